"""Benchmark texts inside a corpus, found with a distributed positional inverted index.

The corpus is indexed once in shards of whole documents: every word with the
positions where it stands. Benchmark phrases are then looked up in each shard
from their rarest word on, without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tables import checkpointed, read_table, words

WINDOW_WORDS = 10
#: Words of a window that stand this near to its rarest word, in any order, are a proximity match.
NEAR_WORDS = 20
SHARD_CHARACTERS = 6_000_000
#: Benchmark items are sent to the executors in blocks of about this many characters.
BLOCK_CHARACTERS = 16_000_000

INDEX_SCHEMA = (
    "shard string, doc_ids array<long>, n_words array<long>, firsts array<int>, "
    "vocabulary binary, term_ends binary, postings binary"
)
HIT_SCHEMA = "shard string, row int, positions array<int>, item_ids array<string>, near_item_ids array<string>"


def _pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _index(doc_ids: list, texts: list) -> dict:
    """One shard. Positions run on over its documents, with a gap that no window or proximity bridges."""
    vocabulary: dict[bytes, int] = {}
    terms, positions, firsts, counts, at = [], [], [], [], 0
    for text in texts:
        found = words(text)
        terms.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found], np.int32))
        positions.append(np.arange(at, at + len(found), dtype=np.int32))
        firsts.append(at)
        counts.append(len(found))
        at += len(found) + NEAR_WORDS + 1
    term = np.concatenate(terms)
    order = np.argsort(term, kind="stable")
    postings = np.concatenate(positions)[order]
    key = f"{doc_ids[0]}-{len(doc_ids)}-{np.random.default_rng().integers(1 << 62):x}"
    return {
        "shard": key,
        "doc_ids": doc_ids,
        "n_words": counts,
        "firsts": firsts,
        "vocabulary": _pack(b" ".join(vocabulary)),
        "term_ends": _pack(np.cumsum(np.bincount(term, minlength=len(vocabulary))).astype(np.int32).tobytes()),
        "postings": _pack(np.diff(postings, prepend=np.int32(0)).astype(np.int32).tobytes()),
    }


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of whole texts, kept in the shared folder; null texts have no words.

    A shard holds the documents of about six million characters, or one longer
    document, so frequent words have a posting list in every shard and none grows
    with the corpus.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for i, t in zip(batch["doc_id"], batch["text"]):
                if texts and size + len(t or "") > SHARD_CHARACTERS:
                    yield pd.DataFrame([_index(ids, texts)])
                    ids, texts, size = [], [], 0
                ids.append(None if pd.isna(i) else int(i))
                texts.append(t)
                size += len(t or "")
            if texts:
                yield pd.DataFrame([_index(ids, texts)])

    selected = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return checkpointed(selected.mapInPandas(shards, INDEX_SCHEMA))


class _Shard:
    """A shard of the index, opened for lookups."""

    def __init__(self, row):
        self.term = {w: i for i, w in enumerate(_unpack(row.vocabulary).split(b" "))}
        self.ends = np.concatenate([[0], np.frombuffer(_unpack(row.term_ends), np.int32)])
        self.postings = np.cumsum(np.frombuffer(_unpack(row.postings), np.int32), dtype=np.int32)
        self.firsts = np.asarray(row.firsts)

    def lists(self, window: list[bytes]) -> list[tuple[int, np.ndarray]] | None:
        """``(offset, posting list)`` of each word, the rarest first; None if a word is absent."""
        terms = [self.term.get(w) for w in window]
        if None in terms:
            return None
        found = [(i, self.postings[self.ends[t] : self.ends[t + 1]]) for i, t in enumerate(terms)]
        return sorted(found, key=lambda x: len(x[1]))

    def phrase(self, lists: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Where the words stand one after the other: first positions."""
        starts = lists[0][1] - lists[0][0]
        for offset, postings in lists[1:]:
            if not len(starts):
                break
            at = np.searchsorted(postings, starts + offset)
            starts = starts[postings[np.minimum(at, len(postings) - 1)] == starts + offset]
        return starts

    def near(self, lists: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Positions of the rarest word that have every other word near them."""
        anchors = lists[0][1]
        for _, postings in lists[1:]:
            if not len(anchors):
                break
            anchors = anchors[
                np.searchsorted(postings, anchors - NEAR_WORDS) < np.searchsorted(postings, anchors + NEAR_WORDS, "right")
            ]
        return anchors


def _windows(item: list[bytes], size: int) -> list[list[bytes]]:
    return [item[i : i + size] for i in range(max(1, len(item) - size + 1))] if item else []


def search(index: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per indexed document, its exact phrase and proximity matches with benchmark items.

    Returns ``doc_id, n_words, n_hit, item_ids, near_item_ids``: a word is hit
    if it lies in an occurrence of ``size`` consecutive item words (of the whole
    item, if it has fewer). Ids of items are strings in sorted order, each once.
    An item without words matches nothing; one without an id counts as ``null``.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").where(
        "text IS NOT NULL"
    )
    characters = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    hits = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(index, [(r["item_id"], words(r["text"])) for r in chosen], size)
        hits = found if hits is None else hits.union(found)
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    per_document = hits.groupBy("shard", "row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).cast("long").alias("n_hit"),
        together("item_ids"),
        together("near_item_ids"),
    )
    documents = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "document")).select(
        "shard", "row", "document.doc_ids", "document.n_words"
    )
    none = F.array().cast("array<string>")
    return documents.join(per_document, ["shard", "row"], "left").select(
        F.col("doc_ids").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
    )


def _search_block(index: DataFrame, items: list[tuple[str, list[bytes]]], size: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(items)

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard, found = _Shard(row), {}
                for item_id, item in shared.value:
                    for window in _windows(item, size):
                        lists = shard.lists(window)
                        if lists is None:
                            continue
                        for start in shard.phrase(lists).tolist():
                            document = int(np.searchsorted(shard.firsts, start, "right")) - 1
                            hit = found.setdefault(document, (set(), set(), set()))
                            hit[0].update(range(start, start + len(window)))
                            hit[1].add(item_id)
                        for document in np.unique(np.searchsorted(shard.firsts, shard.near(lists), "right") - 1).tolist():
                            found.setdefault(document, (set(), set(), set()))[2].add(item_id)
                rows = [(row.shard, d, sorted(a), sorted(b), sorted(c)) for d, (a, b, c) in found.items()]
                yield pd.DataFrame(rows, columns=["shard", "row", "positions", "item_ids", "near_item_ids"])

    return index.select("shard", "firsts", "vocabulary", "term_ends", "postings").mapInPandas(lookup, HIT_SCHEMA)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
