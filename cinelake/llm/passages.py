"""Passages that documents share, exactly or nearly, wherever they stand in a text.

Line breaks say little about where a copied passage starts, so texts are cut at
words that stand out among their neighbours. As this depends on a few words
only, a passage is cut at the same places in every document that has it. The cuts
give two kinds of paragraphs. Long ones, of about a hundred words, are compared
nearly: MinHash bands over word shingles propose pairs, whose exact Jaccard
similarity decides. Short ones start at every cut, overlap, and are compared
exactly, which finds passages too short to hold a long paragraph.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.tables import checkpointed, read_table, rows_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: The shortest passages that are looked for, and the fewest words of a paragraph. Of a passage of 50 words there are
#: nearly always 30 between two of its cuts.
PASSAGE_WORDS, LEAST_WORDS = 50, 30
#: A cut's hash is the smallest among so many on either side, for short and for long paragraphs.
NEAR_CUTS, FAR_CUTS = 5, 24
#: With 3 hashes a band, 10 bands miss a pair of similarity 0.8 about once in 1,300 times.
BANDS, BAND_HASHES = 10, 3
#: Distinct paragraphs that one task compares; larger groups are compared part against part.
PARAGRAPHS_AT_ONCE = 1000
#: The most rows of candidates (about 40 bytes each) that are sent to all tasks.
CANDIDATES_TO_SEND = 1_000_000
#: Common words are shuffled as two bytes, all others as six. They are counted in the beginnings of some texts.
COMMON_WORDS, COUNTED_TEXTS, COUNTED_CHARS = 65_535, 0.01, 2000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(0, 1 << 32, (BANDS * BAND_HASHES, 1), np.uint32) | np.uint32(1)
_SPACE = re.compile(r"[\x20\x09-\x0D]")
#: Code points taken apart into words at once; a word that crosses the border is taken whole.
_SLICE = 1 << 20


class Words(NamedTuple):
    """The words of a text: where each starts and ends in code points, and its hash, with A-Z lower-cased."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


class Paragraphs(NamedTuple):
    """Paragraphs by the first word and the word after the last."""

    first: np.ndarray
    end: np.ndarray


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def words_of(text: str) -> Words:
    parts, at = [], 0
    while at < len(text):
        border = _SPACE.search(text, at + _SLICE)
        end = border.start() if border else len(text)
        parts.append(_words(text[at:end], at))
        at = end
    return Words(*map(np.concatenate, zip(*parts))) if parts else _words("", 0)


def _words(text: str, offset: int) -> Words:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64))
    points = np.where((points >= 65) & (points <= 90), points + np.uint32(32), points)
    lengths = ends - starts
    # A word's hash is a polynomial in its code points, all words' being added up at once.
    powers = np.cumprod(np.full(lengths.max(), _MIX))
    letters = points[~space] * powers[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)]
    return Words(starts + offset, ends + offset, _mixed(np.add.reduceat(letters, np.cumsum(lengths) - lengths)))


def cuts(hashes: np.ndarray, reach: int) -> np.ndarray:
    """The words at which to cut: those whose hash with the next word is the smallest within ``reach`` words."""
    pairs = _mixed(hashes[:-1] ^ _mixed(hashes[1:]))
    size = 2 * reach + 1
    if len(pairs) < size:
        return np.zeros(0, np.int64)
    # Minima over twice as many neighbours at a time, until they cover the reach.
    least, covered = pairs, 1
    while covered < size:
        step = min(covered, size - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    return np.flatnonzero(pairs[reach : len(pairs) - reach] == least) + reach


def long_paragraphs(hashes: np.ndarray) -> Paragraphs:
    """From each far cut to the next but one, or to the text's end; its start is a cut too.

    So they overlap, and a changed word near a cut spoils no more than one of them.
    """
    edges = np.concatenate([[0], cuts(hashes, FAR_CUTS), [len(hashes)]])
    first, end = (edges[:-2], edges[2:]) if len(edges) > 2 else (edges[:1], edges[1:])
    enough = end - first >= LEAST_WORDS
    return Paragraphs(first[enough], end[enough])


def short_paragraphs(hashes: np.ndarray) -> Paragraphs:
    """From each near cut to the first one that completes the fewest words of a paragraph."""
    edges = cuts(hashes, NEAR_CUTS)
    ends = np.searchsorted(edges, edges + LEAST_WORDS)
    first = edges[ends < len(edges)]
    return Paragraphs(first, edges[ends[: len(first)]])


def bands(hashes: np.ndarray, paragraphs: Paragraphs) -> np.ndarray:
    """For each paragraph, one key for each band of its MinHash signature over word shingles."""
    count = len(hashes) - SHINGLE_WORDS + 1
    shingles = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = _mixed(shingles ^ hashes[i : i + count])
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    # Every other minimum is taken from one paragraph's end on, and of no use.
    edges = np.stack([paragraphs.first, paragraphs.end - SHINGLE_WORDS + 1], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == count else edges
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(paragraphs.first), axis=1)
    for i in range(BAND_HASHES):
        least = [np.minimum.reduceat(shingles * seed, edges)[::2] for seed in _SEEDS[i::BAND_HASHES]]
        keys = _mixed(keys ^ np.stack(least))
    return keys.T.view(np.int64)


def _apart(digests: list[bytes], paragraphs: Paragraphs) -> tuple[list[int], list[bool]]:
    """Which paragraphs of a text to keep, and which of those repeat an earlier one.

    Of equal ones that overlap, as in a text that goes round in circles, only the first is kept.
    """
    kept, again, ends = [], [], {}
    for i, (digest, first, end) in enumerate(zip(digests, paragraphs.first.tolist(), paragraphs.end.tolist())):
        last = ends.get(digest)
        if last is None or last <= first:
            ends[digest] = end
            kept.append(i)
            again.append(last is not None)
    return kept, again


def _signed(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The paragraphs of some documents as rows of ``PARAGRAPH_COLUMNS``."""
    rows, places, digests, repeats, keys, widths = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)], [], [], [], []
    for row, text in enumerate(texts):
        words = words_of(text.as_py() or "")
        if len(words.hashes) < PASSAGE_WORDS:
            continue
        hashed = words.hashes.tobytes()
        for kind, paragraphs in enumerate((long_paragraphs(words.hashes), short_paragraphs(words.hashes))):
            if not len(paragraphs.first):
                continue
            borders = zip((8 * paragraphs.first).tolist(), (8 * paragraphs.end).tolist())
            found = [xxhash.xxh3_128_digest(hashed[a:b], kind) for a, b in borders]
            kept, again = _apart(found, paragraphs)
            digests += [found[i] for i in kept]
            repeats += again
            rows.append(np.full(len(kept), row))
            places.append(np.stack([words.starts[paragraphs.first[kept]], words.ends[paragraphs.end[kept] - 1]]))
            keys += [bands(words.hashes, paragraphs)[kept].ravel()] if kind == 0 else []
            widths.append(np.full(len(kept), 0 if kind else BANDS))
    starts, ends = np.concatenate(places, axis=1)
    lists = np.concatenate([[0], *widths]).cumsum().astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(np.concatenate(rows))),
            pa.array(starts, pa.int32()),
            pa.array(ends - starts, pa.int32()),
            pa.array(digests, pa.binary()),
            pa.array(repeats, pa.bool_()),
            pa.ListArray.from_arrays(lists, np.concatenate([np.zeros(0, np.int64), *keys])),
        ],
        [c.split()[0] for c in PARAGRAPH_COLUMNS.split(", ")],
    )


class WordCodes:
    """Exact short codes for 32-bit word hashes: a common word's place among ``common``, or 0 and the hash itself."""

    def __init__(self, common: list[int]):
        self.common = np.array([0, *sorted(set(common) - {0})], np.uint32)

    def packed(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each word, and the hashes of those with code 0."""
        places = np.searchsorted(self.common, words)
        places[places == len(self.common)] = 0
        codes = np.where(self.common[places] == words, places, 0).astype(np.uint16)
        return codes, words[codes == 0]

    def unpacked(self, codes: np.ndarray, others: np.ndarray) -> np.ndarray:
        words = self.common[codes]
        words[codes == 0] = others
        return words


PARAGRAPH_COLUMNS = "doc_id long, start int, n_chars int, digest binary, again boolean, bands array<long>"


def similar_links(texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all texts, given by 32-bit word hashes, of an exact Jaccard similarity of at least 0.8; as few as do so.

    The shared shingles of a text with all others are counted at once from the
    lists of texts that hold each shingle.
    """
    numbers: dict[bytes, int] = {}
    sets = []
    for text in texts:
        words = text.tobytes()
        grams = {words[i : i + 4 * SHINGLE_WORDS] for i in range(0, len(words) - 4 * (SHINGLE_WORDS - 1), 4)}
        sets.append(np.array([numbers.setdefault(g, len(numbers)) for g in grams]))
    sizes = np.array([len(s) for s in sets])
    holders = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    holders, ends = holders[order], np.concatenate([[0], np.cumsum(np.bincount(shingles))])
    group = np.arange(len(sets))
    links = []
    for i, own in enumerate(sets):
        if len(links) == len(sets) - 1:
            break  # all are connected
        shared = np.bincount(np.concatenate([holders[ends[s] : ends[s + 1]] for s in own.tolist()]), minlength=len(sets))
        near = np.flatnonzero(shared >= SIMILARITY * (sizes + sizes[i] - shared))
        for g in set(group[near].tolist()) - {group[i]}:
            links.append((i, int(near[group[near] == g][0])))
            group[group == g] = group[i]
    return links


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The passages of ``docs`` that other documents have too, exactly or nearly.

    Every passage of at least 50 words is looked for, wherever it stands; shared
    runs of 30 to 49 words may be found as well. A passage is as long as the
    paragraphs in it that are shared, so it may lack some words at either end.

    Returns ``doc_id, start, n_chars, n_copies, first_doc_id, repeated``: where
    the passage stands in code points, how many copies there are of what it
    repeats most often, the smallest document id with a copy of any part, and
    whether it is to be removed, which is all but the first copy by document id
    and place. Documents without such passages, null and empty texts have no
    rows; null ids count as one document, which sorts first.
    """
    null_id = F.lit(-(1 << 63)).cast("long")
    source = docs.select(F.coalesce(F.col(doc_id).cast("long"), null_id).alias("doc_id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _signed(batch["doc_id"], batch["text"])

    found = checkpointed(source.mapInArrow(sign, PARAGRAPH_COLUMNS))
    copies = found.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.count("*").alias("n_copies")
    )
    near = checkpointed(_near_classes(source, found))
    classes = (
        near.join(copies, "digest")
        .groupBy("component")
        .agg(*[f(c).alias(c) for f, c in ((F.min, "first_doc_id"), (F.max, "last_doc_id"), (F.sum, "n_copies"))])
    )
    shared = copies.join(near.select("digest"), "digest", "left_anti").unionByName(near.join(classes, "component").drop("component"))
    shared = checkpointed(shared.where("first_doc_id < last_doc_id").drop("last_doc_id"))
    paragraphs = found.drop("bands").join(shared, "digest")
    passages = _joined(paragraphs.withColumn("repeated", F.col("again") | (F.col("doc_id") != F.col("first_doc_id"))))
    return passages.withColumns({c: F.nullif(F.col(c), null_id) for c in ("doc_id", "first_doc_id")})


def _joined(paragraphs: DataFrame) -> DataFrame:
    """Paragraphs of a document that overlap or touch, as one passage; those to be removed apart from the others."""
    before = Window.partitionBy("doc_id", "repeated").orderBy("start", "n_chars")
    end = F.col("start") + F.col("n_chars")
    reached = F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1))
    numbered = paragraphs.withColumn("opens", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int")).withColumn(
        "passage", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("doc_id", "repeated", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max(end).alias("end"),
            F.max("n_copies").alias("n_copies"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .select("doc_id", "start", (F.col("end") - F.col("start")).alias("n_chars"), "n_copies", "first_doc_id", "repeated")
    )


def _near_classes(source: DataFrame, found: DataFrame) -> DataFrame:
    """``(digest, component)`` of the long paragraphs that are similar to others."""
    # Of candidates a 64-bit number is enough, since their words are compared afterwards.
    keys = found.select(F.xxhash64("digest").alias("number"), F.explode("bands").alias("key"))
    collisions = keys.groupBy("key").agg(F.min("number").alias("least"), F.max("number").alias("most")).where("least < most")
    collisions = checkpointed(collisions.drop("most"))
    candidates = checkpointed(
        connected_components(keys.join(collisions, "key").select(F.col("least").alias("a"), F.col("number").alias("b")))
    )
    return connected_components(_verified(source, candidates)).select(F.col("node").alias("digest"), "component")


def _common_words(source: DataFrame) -> list[int]:
    """The 32-bit hashes of the most frequent words in a sample of the texts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words_of(text.as_py() or "").hashes >> np.uint64(32) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64))], ["word"])

    texts = source.select(F.substring("text", 1, COUNTED_CHARS).alias("text")).sample(COUNTED_TEXTS, seed=7)
    counts = texts.mapInArrow(hashed, "word long").groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect()]


def _verified(source: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the digests of candidates whose words are similar enough.

    The texts are read a second time, and only the words of candidates are kept.
    A group of candidates with more than ``PARAGRAPHS_AT_ONCE`` members is dealt
    to parts, and every two parts meet in a task of their own.
    """
    word_codes = WordCodes(_common_words(source))

    def long_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[bytes, tuple[bytes, bytes]] = {}
            for text in batch["text"]:
                hashes = words_of(text.as_py() or "").hashes
                if len(hashes) >= PASSAGE_WORDS:
                    words = hashes.tobytes()
                    codes, others = word_codes.packed((hashes >> np.uint64(32)).astype(np.uint32))
                    before = np.concatenate([[0], np.cumsum(codes == 0)])
                    for a, b in zip(*map(np.ndarray.tolist, long_paragraphs(hashes))):
                        packed = codes[a:b].tobytes(), others[before[a] : before[b]].tobytes()
                        rows[xxhash.xxh3_128_digest(words[8 * a : 8 * b], 0)] = packed
            columns = [list(rows), [codes for codes, _ in rows.values()], [others for _, others in rows.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["digest", "codes", "others"])

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / PARAGRAPHS_AT_ONCE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (
        candidates.join(sizes, "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.col("node").alias("number"), "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
        )
    )

    # Few enough candidates go to all tasks, which spares the other paragraphs' words the shuffle.
    if dealt.limit(CANDIDATES_TO_SEND + 1).count() <= CANDIDATES_TO_SEND:
        dealt = F.broadcast(dealt)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), itemgetter(0, 1, 2)):
            texts = {
                digest: word_codes.unpacked(np.frombuffer(codes, np.uint16), np.frombuffer(others, np.uint32))
                for *_, digest, codes, others in rows
            }
            digests, links = list(texts), similar_links(list(texts.values()))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([digests[i] for i in side], pa.binary()) for side in zip(*links)], ["a", "b"])

    words = source.select("text").mapInArrow(long_ones, "digest binary, codes binary, others binary")
    group = ["component", "low", "high"]
    met = words.withColumn("number", F.xxhash64("digest")).join(dealt, "number").select(*group, "digest", "codes", "others")
    return met.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a binary, b binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages that documents share, and which copies of them to remove."""
    return shared_passages(read_table(spark, folder, "documents"))
