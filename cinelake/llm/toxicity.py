"""Toxicity of documents by their nearest labelled examples.

Texts are compared by the TF-IDF cosine over all their words, in which the
words that mark toxic examples weigh more. So do beginnings of words that mark
them, as they let the forms of a word count together. The examples are kept in
an inverted index cut into blocks. Words that many examples have are only added
up for blocks that can hold a nearer example, by the highest weight of each such
word per block, and the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tables import checkpointed, fold, labelled_sample, read_table, words

#: The most labelled documents that become examples.
EXAMPLES = 10_000
BLOCK_EXAMPLES = 64
NEIGHBOURS = 15
#: Words that more than this share of the examples have are scored block by block.
COMMON_SHARE = 0.1
#: Blocks that are scored first, to learn which cosine the others must reach.
FIRST_BLOCKS = 16
#: Texts that are compared with a block in one step.
TEXTS_AT_ONCE = 32
#: Different words whose beginnings are remembered, as most words of a text have been seen before.
REMEMBERED_WORDS = 1 << 17
#: Bytes of the word beginnings that are tried beside the whole words.
SHORTEST_BEGINNING, LONGEST_BEGINNING = 3, 12
#: How many times its IDF a word weighs that marks toxic examples.
MARKING_WEIGHT = 10
#: Weight of the examples' overall share of toxic texts beside the neighbours' votes, whose weights are cosines.
PRIOR_WEIGHT = 0.25
TOXIC_SCORE = 0.5


class Beginnings(dict[bytes, list[bytes]]):
    """For each word that is looked up, those of the given beginnings that it has, written with a star."""

    def __init__(self, beginnings: Iterable[bytes] = ()):
        super().__init__()
        self.by_start: dict[bytes, list[bytes]] = {}
        for beginning in beginnings:
            self.by_start.setdefault(beginning[:SHORTEST_BEGINNING], []).append(beginning)

    def __missing__(self, word: bytes) -> list[bytes]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        listed = self.by_start.get(word[:SHORTEST_BEGINNING], ())
        self[word] = found = [b + b"*" for b in listed if len(word) > len(b) and word.startswith(b)]
        return found


def terms(text: str | None, beginnings: Beginnings) -> Counter[bytes]:
    """How often a text has each word, and each of the given beginnings, written with a star, in longer words."""
    found = Counter(words(text))
    for word, n in list(found.items()):
        for beginning in beginnings[word]:
            found[beginning] += n
    return found


class ExampleIndex:
    """Labelled examples by term, in blocks, with each block's highest weight of every common term."""

    def __init__(
        self,
        weights: dict[bytes, float],
        examples: Iterable[tuple[int, dict[bytes, int], int]],
        beginnings: Beginnings | None = None,
    ):
        self.numbers = {w: i for i, w in enumerate(weights)}
        self.weights = np.array(list(weights.values()))
        self.beginnings = beginnings or Beginnings()
        telling, silent = [], []
        for i, counts, label in examples:
            numbers, values = self.vector(counts)
            if len(numbers):
                telling.append((numbers[np.argsort(-values, kind="stable")[:8]].tolist(), i, label, numbers, values))
            else:
                silent.append(label)
        self.silent_share = sum(silent) / len(silent) if silent else 0.0
        # Examples of like words go to the same blocks, which makes their highest weights tell more.
        telling.sort(key=lambda x: x[:2])
        self.ids = np.array([x[1] for x in telling], np.int64)
        self.labels = np.array([x[2] for x in telling], np.int64)
        self.share = float(self.labels.mean()) if telling else 0.0
        self.blocks = -(-len(telling) // BLOCK_EXAMPLES)
        if not telling:
            return
        numbers, values = np.concatenate([x[3] for x in telling]), np.concatenate([x[4] for x in telling])
        places = np.repeat(np.arange(len(telling), dtype=np.int32), [len(x[3]) for x in telling])
        held = np.bincount(numbers, minlength=len(weights))
        common = np.flatnonzero(held > COMMON_SHARE * len(telling))
        self.common = np.full(len(weights), -1, np.int32)
        self.common[common] = np.arange(len(common))
        dense = self.common[numbers] >= 0
        table = np.zeros((self.blocks * BLOCK_EXAMPLES, len(common)), np.float32)
        table[places[dense], self.common[numbers[dense]]] = values[dense]
        self.table = table.reshape(self.blocks, BLOCK_EXAMPLES, len(common))
        self.highest = self.table.max(axis=1)
        numbers, places, values = numbers[~dense], places[~dense], values[~dense]
        order = np.argsort(numbers, kind="stable")
        self.places, self.values = places[order], values[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(weights)))])

    def vector(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """The terms' numbers and their TF-IDF weights, scaled to length one.

        Terms that no example has are left out. They would make all cosines of a
        text smaller in the same proportion.
        """
        numbers = np.array([self.numbers.get(w, -1) for w in counts], np.int32)
        times = np.array(list(counts.values()), float)[numbers >= 0]
        numbers = numbers[numbers >= 0]
        values = np.sqrt(times) * self.weights[numbers]
        return numbers, values / np.sqrt((values * values).sum()) if len(values) else values

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> list[list[tuple[float, int]]]:
        """For each vector the ``k`` highest positive cosines, with the examples' places in the index."""
        if not self.blocks:
            return [[] for _ in vectors]
        scores = np.zeros((len(vectors), self.blocks * BLOCK_EXAMPLES))
        often = np.zeros((len(vectors), self.table.shape[2]), np.float32)
        for i, (numbers, asked) in enumerate(vectors):
            common = self.common[numbers]
            often[i, common[common >= 0]] = asked[common >= 0]
            numbers, asked = numbers[common < 0], asked[common < 0]
            if len(numbers):
                starts, lengths = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
                entries = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
                entries += np.arange(len(entries))
                parts = self.values[entries] * np.repeat(asked, lengths)
                scores[i] = np.bincount(self.places[entries], parts, scores.shape[1])
        blocks = scores.reshape(len(vectors), self.blocks, BLOCK_EXAMPLES)
        bounds = blocks.max(axis=2) + often @ self.highest.T
        order = np.argsort(-bounds.max(axis=0), kind="stable")

        def reached(blocks: np.ndarray) -> np.ndarray:
            """What k examples reach at least, as the best ones of k blocks do."""
            best = blocks.max(axis=2)
            return np.partition(best, -k, axis=1)[:, -k] if self.blocks >= k else np.zeros(len(best))

        for part in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            # Sums without the common words are never too high, so what the k-th reaches is a bound from the start.
            # The margin is for rounding, as bounds and cosines are added up in different orders.
            open_ = bounds >= reached(blocks)[:, None] - 1e-6
            for block in part:
                asking = np.flatnonzero(open_[:, block])
                if len(asking):
                    blocks[asking, block] += often[asking] @ self.table[block].T
        found = []
        for row, least in zip(scores, reached(blocks)):
            places = np.flatnonzero((row >= least - 1e-6) & (row > 0))
            places = places[np.lexsort((places, -row[places].round(6)))[:k]]
            found.append(list(zip(row[places].tolist(), places.tolist())))
        return found

    def judge(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text the share of toxic examples among the nearest, weighted by cosine, and those examples' ids."""
        for near in self.nearest([self.vector(terms(t, self.beginnings)) for t in texts]):
            if not near:
                yield self.silent_share, []
                continue
            cosines, places = np.array([c for c, _ in near]), np.array([p for _, p in near])
            votes = (cosines * self.labels[places]).sum() + PRIOR_WEIGHT * self.share
            yield float(votes / (cosines.sum() + PRIOR_WEIGHT)), self.ids[places].tolist()


def marking_terms(sample: DataFrame) -> list[bytes]:
    """Words, and beginnings of words with a star, that more toxic examples have than others, beyond chance.

    Texts that repeat count once. Less than one of n terms is expected to exceed
    a chi-squared statistic of 2 ln n by chance. Twice that is asked for, as near
    copies of a toxic example repeat its other words too.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            has, both = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                found = set(words(text))
                lengths = range(SHORTEST_BEGINNING, LONGEST_BEGINNING + 1)
                found |= {w[:n] + b"*" for w in found for n in lengths if n < len(w)}
                has.update(found)
                if label:
                    both.update(found)
            yield pd.DataFrame({"term": list(has), "has": list(has.values()), "both": [both[t] for t in has]})

    sample = sample.dropDuplicates(["text", "label"])
    totals = sample.agg(F.count("*").alias("all"), F.sum("label").alias("toxic")).first()
    n, toxic = totals["all"], totals["toxic"] or 0
    if not 0 < toxic < n:
        return []
    counted = checkpointed(
        sample.select("text", "label")
        .mapInPandas(spread, "term binary, has long, both long")
        .groupBy("term")
        .agg(F.sum("has").cast("double").alias("has"), F.sum("both").cast("double").alias("both"))
        .where("has > 1")
    )
    tried = counted.count()
    excess = F.col("both") * n - F.col("has") * toxic
    statistic = excess * excess * n / (F.col("has") * (n - F.col("has") + 1e-9) * toxic * (n - toxic))
    marking = counted.where((F.col("both") > F.col("has") / 2) & (excess > 0) & (statistic > 4 * math.log(max(2, tried))))
    return sorted(bytes(r["term"]) for r in marking.select("term").collect())


def inverse_frequencies(docs: DataFrame, vocabulary: Iterable[bytes], beginnings: Beginnings) -> dict[bytes, float]:
    """The IDF of the vocabulary's terms over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, found, documents = shared.value, Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                present = set(words(text))
                found.update(known.intersection(present.union(*map(beginnings.__getitem__, present))))
            documents += len(batch)
        yield pd.DataFrame([(b"", documents), *found.items()], columns=["term", "documents"])

    counted = docs.select("text").mapInPandas(count, "term binary, documents long").groupBy("term").agg(F.sum("documents"))
    having = dict(zip(*(column.to_pylist() for column in counted.toArrow().columns)))
    return {w: math.log((1 + having.get(b"", 0)) / (1 + having.get(w, 0))) + 1 for w in sorted(vocabulary)}


def fit_toxicity(docs: DataFrame, labels: DataFrame, bound: int = EXAMPLES) -> ExampleIndex:
    """Index at most ``bound`` labelled documents; those of the held-out fifth are never used."""
    known = labels.where((fold("doc_id", 5) > 0) & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    sample = checkpointed(labelled_sample(docs, known, bound))
    marking = marking_terms(sample)
    beginnings = Beginnings(term[:-1] for term in marking if term.endswith(b"*"))
    examples = sample.select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    ids, texts, toxic = examples.columns
    vocabulary = {term for text in texts for term in terms(text.as_py(), beginnings)}
    weights = inverse_frequencies(docs, vocabulary, beginnings)
    for term in vocabulary.intersection(marking):
        weights[term] *= MARKING_WEIGHT
    counted = ((i.as_py(), terms(text.as_py(), beginnings), label.as_py()) for i, text, label in zip(ids, texts, toxic))
    return ExampleIndex(weights, counted, beginnings)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Add ``score`` and ``evidence``, the ids of the nearest examples, replacing columns of these names.

    A text without a word of the examples, also an empty or null one, scores as
    the labelled examples without words, and has no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        examples = shared.value
        for texts in batches:
            parts = (texts.iloc[at : at + TEXTS_AT_ONCE] for at in range(0, len(texts), TEXTS_AT_ONCE))
            judged = [found for part in parts for found in examples.judge(part)]
            yield pd.DataFrame(judged, columns=["score", "evidence"])

    found = docs.select("*", score(F.col(text)).alias("__judged"))
    return found.withColumns({c: F.col("__judged")[c] for c in ("score", "evidence")}).drop("__judged")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, with the labelled documents that speak for it."""
    docs = read_table(spark, folder, "documents")
    index = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), index).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "evidence",
    )
