"""Byte-level BPE: exact encoding in linear time, and decoding.

A token sequence is what the merges would give exactly when every two adjacent
tokens are what the merges give for their joined bytes. So a piece of text is
encoded by taking the longest vocabulary match at each position that is
compatible with the token before it, and stepping back where none is. Each
position has one valid token sequence leading to it, so it is tried once.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# \s of the regex module also matches the four ASCII separators, which are not white space in Unicode.
_SPLIT = regex.compile(
    SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)

PIECES_REMEMBERED = 1 << 17
PAIRS_REMEMBERED = 1 << 18
LONG_PIECE = 100
#: Rows whose results are held at a time.
ROWS_AT_ONCE = 250


class BytePairEncoder:
    """Encoder for one table of token ranks.

    Bytes are kept as Latin-1 strings, one character a byte, which is what the
    automaton takes. A merged token must rank after its two parts, as in every
    trained vocabulary.
    """

    def __init__(self, rank_file: bytes):
        rows = map(bytes.split, rank_file.splitlines())
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.automaton.add_word(token)
        self.compatible = lru_cache(PAIRS_REMEMBERED)(self._compatible)
        self.matches = lru_cache(None)(self._matches)
        self.edges = lru_cache(None)(self._edges)
        self.short_piece = lru_cache(PIECES_REMEMBERED)(self.encode_piece)
        self.whole = {token: array("i", [rank]).tobytes() for token, rank in self.ranks.items()}

    def merge(self, data: str, until: int = 1) -> list[str]:
        """Merge the lowest-ranked adjacent pair until ``until`` parts or no such pair is left."""
        parts = list(data)
        while len(parts) > until:
            ranked = [(self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(ranked)
            if rank == math.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: str) -> tuple[list[str], list[str]]:
        """The parts that begin and that end the token while it is merged, shortest first."""
        if len(token) == 1:
            return [token], [token]
        left, right = self.merge(token, until=2)
        return [*self.edges(left)[0], token], [*self.edges(right)[1], token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves these two tokens."""
        ends, starts = self.edges(self.tokens[left])[1], self.edges(self.tokens[right])[0]
        i = j = 0
        while True:
            grow_left = self.ranks[ends[i + 1]] if i + 1 < len(ends) else math.inf
            grow_right = self.ranks[starts[j + 1]] if j + 1 < len(starts) else math.inf
            across = self.ranks.get(ends[i] + starts[j], math.inf)
            if across < grow_left and across <= grow_right and across < math.inf:
                return False
            if grow_left == grow_right == math.inf:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _matches(self, path: str) -> tuple[tuple[int, int], ...]:
        """``(length, rank)`` of the tokens that a path of the automaton begins with, the longest first."""
        return tuple((n, self.ranks[path[:n]]) for n in range(len(path), 0, -1) if path[:n] in self.ranks)

    def encode_piece(self, piece: str) -> bytes:
        """The piece's token ids as packed 32-bit integers."""
        data = piece.encode().decode("latin-1")
        if data in self.whole:
            return self.whole[data]
        matches, compatible, longest_prefix, longest = self.matches, self.compatible, self.automaton.longest_prefix, self.longest
        ids: list[int] = []
        sizes: list[int] = []
        untried: list[Iterator[tuple[int, int]]] = []
        at, end = 0, len(data)
        candidates = iter(matches(data[: longest_prefix(data[:longest])]))
        while True:
            for size, rank in candidates:
                if not ids or compatible(ids[-1], rank):
                    ids.append(rank)
                    at += size
                    if at == end:
                        return array("i", ids).tobytes()
                    sizes.append(size)
                    untried.append(candidates)
                    candidates = iter(matches(data[at : at + longest_prefix(data[at : at + longest])]))
                    break
            else:
                candidates = untried.pop()
                ids.pop()
                at -= sizes.pop()

    def encode(self, text: str) -> np.ndarray:
        pieces = _SPLIT.findall(text)
        encode = self.short_piece if max(map(len, pieces), default=0) < LONG_PIECE else self.encode_piece
        return np.frombuffer(b"".join(map(encode, pieces)), np.int32)


@lru_cache(2)
def encoder(rank_file: bytes) -> BytePairEncoder:
    """The encoder of a rank file, built once in each Python worker."""
    return BytePairEncoder(rank_file)


@lru_cache(2)
def token_bytes(rank_file: bytes) -> np.ndarray:
    """The bytes of each token id, by position."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}
    table = np.empty(max(tokens) + 1, object)
    table[list(tokens)] = list(tokens.values())
    return table


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Contents of a rank file (about 1 MB); the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as ``array<int>``, replacing a column of that name.

    A null or empty text has no tokens. No special tokens are used: their
    strings in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(shared.value)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                yield pd.Series([bpe.encode(t or "") for t in texts.iloc[at : at + ROWS_AT_ONCE]], dtype=object)

    return docs.withColumn(output, encode(F.col(text)))


def decode_tokens(docs: DataFrame, rank_file: bytes, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for, replacing a column of that name.

    Null ids decode to no bytes; an id outside the vocabulary is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_bytes(shared.value)
        for rows in batches:
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = rows.iloc[at : at + ROWS_AT_ONCE]
                # Unsigned, a negative id is out of range instead of counting from the table's end.
                yield pd.Series([b"" if r is None else b"".join(tokens[r.astype(np.uint32)]) for r in part], dtype=object)

    return docs.withColumn(output, decode(F.col(ids)))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    coded = encode_texts(docs.select("doc_id", "text"), rank_file).drop("text")
    return decode_tokens(coded, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, to compare tokenisations between runs and engines."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_rank_file())
