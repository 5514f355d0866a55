"""Document quality: logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import ftrl
from cinelake.llm.tables import fold, labelled_sample, read_table

FEATURES = 1 << 18
#: The most labelled documents that the model is fitted on; those of the smallest id hashes are taken.
TRAINING_DOCUMENTS = 10_000
ACCEPTED_SCORE = 0.3
SETTINGS = ftrl.Settings(alpha=2.0, l1=0.01, l2=0.0)

# Letters become a or A, digits 9; every byte beyond ASCII counts as a small letter.
_FORMS = bytes(
    97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 57 if 48 <= b <= 57 else b for b in range(256)
)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text with square-root counts, scaled to length one.

    The n-grams are the words, their pairs, the pairs of their forms (how a
    word begins and ends in letters, capitals, digits and signs, which also
    tells about words never seen) and whether a word repeats the one before it.
    Feature 0 is the constant term and the only one of an empty or null text.
    """
    data = (text or "").encode()
    words = np.fromiter(map(crc32, data.split()), np.uint64)
    forms = np.fromiter((crc32(w[:2] + w[-2:]) for w in data.translate(_FORMS).split()), np.uint64)
    if not len(words):
        return np.zeros(1, np.int32), np.ones(1, np.float32)
    mix = np.uint64(0x9E3779B97F4A7C15)
    grams = np.concatenate(
        [
            words * mix,
            (words[:-1] * mix ^ words[1:]) * mix,
            (forms * mix ^ np.uint64(1)) * mix,
            (forms[:-1] * mix ^ forms[1:] ^ np.uint64(2 << 32)) * mix,
            (np.uint64(3 << 33) + (words[:-1] == words[1:])) * mix,
        ]
    )
    indices, counts = np.unique((grams >> np.uint64(46)).astype(np.int32), return_counts=True)
    values = np.sqrt(counts)
    values = np.concatenate([[1.0], values / np.sqrt((values**2).sum())])
    return np.concatenate([[0], indices]).astype(np.int32), values.astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learnt from ``labels.quality`` of at most ``bound`` documents; the held-out fifth is never used."""

    def featurised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "order_key": batch["order_key"],
                    "indices": [r[0] for r in rows],
                    "values": [r[1] for r in rows],
                    "label": batch["label"],
                }
            )

    known = labels.where((fold("doc_id", 5) > 0) & F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    examples = (
        labelled_sample(docs, known, bound)
        .select(F.xxhash64("doc_id", "text").alias("order_key"), "text", "label")
        .mapInPandas(featurised, "order_key long, indices array<int>, values array<float>, label int")
    )
    return ftrl.fit(examples, FEATURES, 2, SETTINGS)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality, replacing a column of that name.

    Empty and null texts are scored by the constant term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights[:, 0].copy())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            logits = [float(w[i] @ v) for i, v in map(features, texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))), dtype="float64")

    return docs.withColumn(output, score(F.col(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents")
    weights = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
