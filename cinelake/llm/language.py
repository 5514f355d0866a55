"""Language of documents: multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import ftrl
from cinelake.llm.tables import checkpointed, fold, labelled_sample, read_table

FEATURES = 1 << 15
LONGEST_GRAM = 3
#: The most labelled documents that the weights are fitted on; n-gram frequencies cover all that may be learnt from.
TRAINING_DOCUMENTS = 6_000
SETTINGS = ftrl.Settings(alpha=1.0, l1=0.01, l2=0.001)
UNDETERMINED = "und"
CHARACTERS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in a whole text, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(codes), CHARACTERS_AT_ONCE):
        part = codes[at : at + CHARACTERS_AT_ONCE + LONGEST_GRAM - 1]
        own = min(CHARACTERS_AT_ONCE, len(codes) - at)
        grams = np.zeros(len(part), np.uint32)
        for n in range(LONGEST_GRAM):
            grams = (grams[: len(part) - n] ^ part[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
            counts += np.bincount(grams[:own] >> np.uint32(17), minlength=FEATURES)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF of a text's n-grams, scaled to length one."""
    counts = gram_counts(text)
    indices = np.flatnonzero(counts)
    values = np.sqrt(counts[indices]) * idf[indices]
    return indices.astype(np.int32), (values / max(1e-9, np.sqrt((values**2).sum()))).astype(np.float32)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The IDF of each hashed n-gram over all given documents; one number a feature comes to the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, documents = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found += gram_counts(text) > 0
            documents += len(batch)
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "documents": np.concatenate([[documents], found])})

    counted = (
        docs.where("text IS NOT NULL")
        .select("text")
        .mapInPandas(count, "feature int, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toPandas()
    )
    documents = np.zeros(FEATURES + 1)
    documents[counted["feature"].to_numpy(int) + 1] = counted["documents"]
    return np.log((1 + documents[0]) / (1 + documents[1:])) + 1


def fit_language(docs: DataFrame, bound: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on ``(doc_id, text, lang)``; rows without an id, a text or a language teach nothing.

    A fifth of the chosen documents is kept from training, to find the
    temperature at which the scores are the most likely.
    """
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    idf = inverse_frequencies(known)
    sample = checkpointed(labelled_sample(known, known.select("doc_id", F.col("lang").alias("label")), bound))
    languages = sorted(r["label"] for r in sample.select("label").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def featurised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(t, shared.value) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "order_key": batch["order_key"],
                    "indices": [r[0] for r in rows],
                    "values": [r[1] for r in rows],
                    "label": [languages.index(x) for x in batch["label"]],
                }
            )

    examples = sample.select(F.xxhash64("doc_id").alias("order_key"), "text", "label").mapInPandas(
        featurised, "order_key long, indices array<int>, values array<float>, label int"
    )
    kept_back = F.pmod("order_key", F.lit(5)) == 0
    # A single class has no logits to tell apart; three outputs at least keep one column a language.
    weights = ftrl.fit(examples.where(~kept_back), FEATURES, max(3, len(languages)), SETTINGS)[:, : len(languages)]

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [v @ weights[i] for i, v in zip(batch["indices"], batch["values"])]
            yield pd.DataFrame({"logits": rows, "label": batch["label"]})

    checked = examples.where(kept_back).mapInPandas(logits, "logits array<float>, label int").toPandas()
    return LanguageModel(languages, idf, weights, best_temperature(checked))


def best_temperature(checked: pd.DataFrame) -> float:
    """The divisor of the logits that makes the true classes the most likely."""
    if checked.empty:
        return 1.0
    logits, labels = np.stack(checked["logits"]), checked["label"].to_numpy(int)

    def surprise(temperature: float) -> float:
        right = ftrl.softmax(logits / temperature)[np.arange(len(labels)), labels]
        return float(-np.log(np.maximum(right, 1e-12)).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=surprise))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value

        def one(t: str | None) -> tuple[str, float]:
            if not m.languages or not any(map(str.isalpha, t or "")):
                return UNDETERMINED, 0.0
            indices, values = features(t, m.idf)
            chances = ftrl.softmax(values @ m.weights[indices] / m.temperature)
            best = int(chances.argmax())
            return m.languages[best], float(chances[best])

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.select("*", predict(F.col(text)).alias("__predicted"))
    return found.withColumns({c: F.col("__predicted")[c] for c in ("lang_pred", "score")}).drop("__predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    model = fit_language(docs.where(fold("doc_id", 3) != 1))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )
