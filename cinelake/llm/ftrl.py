"""Sparse logistic regression trained with follow-the-regularised-leader (FTRL-proximal) updates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    """Step size, its start, the elastic net's two penalties, and the least number of updates.

    The examples are passed over as often as the updates need, at least twice.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1
    updates: int = 20_000


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities over the last axis."""
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int, classes: int, settings: Settings) -> np.ndarray:
    """Weights ``(size, outputs)`` from ``(indices, values, class)`` examples, each seen once a pass, in order.

    Two classes have one output, the logit of class 1; more have one each.
    """
    outputs = 1 if classes == 2 else classes
    totals = np.zeros((size, outputs))
    squares = np.zeros((size, outputs))

    def weights(at) -> np.ndarray:
        z, rate = totals[at], (settings.beta + np.sqrt(squares[at])) / settings.alpha + settings.l2
        return np.where(np.abs(z) > settings.l1, (np.sign(z) * settings.l1 - z) / rate, 0.0)

    for _ in range(max(2, -(-settings.updates // max(1, len(examples))))):
        for indices, values, label in examples:
            w = weights(indices)
            logits = values @ w
            if outputs == 1:
                error = 1 / (1 + np.exp(-np.clip(logits, -35, 35))) - label
            else:
                error = softmax(logits)
                error[label] -= 1
            gradient = values[:, None] * error
            before = squares[indices]
            squares[indices] = before + gradient**2
            totals[indices] += gradient - (np.sqrt(squares[indices]) - np.sqrt(before)) / settings.alpha * w
    return weights(slice(None)).astype(np.float32)


def fit(examples: DataFrame, size: int, classes: int, settings: Settings) -> np.ndarray:
    """Train in one executor task on ``(order_key, indices, values, label)`` rows.

    The caller bounds the number of examples; only the weights (``size`` times
    the outputs) come to the driver. Without examples all weights are zero.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in zip(batch["indices"], batch["values"], batch["label"])]
        yield pd.DataFrame({"weights": [train(rows, size, classes, settings).tobytes()]})

    trained = (
        examples.repartition(1).sortWithinPartitions("order_key").drop("order_key").mapInPandas(run, "weights binary")
    )
    row = next(iter(trained.collect()), None)
    outputs = 1 if classes == 2 else classes
    return np.frombuffer(row["weights"], np.float32).reshape(size, outputs) if row else np.zeros((size, outputs), np.float32)
