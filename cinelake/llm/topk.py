"""Exact top-k inner products by branch and bound over dimension blocks.

Candidates are held dimension by dimension. Scores are summed one block of
dimensions at a time, and after each block the candidates that can no longer
reach any query's k-th best score, whatever their remaining dimensions add,
are dropped from the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import read_table

QUERIES_PER_BLOCK = 512
CANDIDATES_PER_BLOCK = 4096
DIMENSIONS_AT_ONCE = 16
#: Candidates are dealt to parts of about this many, and never to fewer parts than named here, so that tasks share them.
CANDIDATES_PER_PART = 1 << 17
FEWEST_PARTS = 8


def _packed(vectors: DataFrame, rows: int, prefix: str, *keys: str) -> DataFrame:
    """Vectors packed into blocks of at most ``rows`` of one length: their ids, and one matrix with a row a dimension."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby([*keys, "dimensions"]):
                for at in range(0, len(group), rows):
                    part = group.iloc[at : at + rows]
                    matrix = np.stack(part["vector"].to_list()).astype(np.float64).T
                    values = [*key, part["vec_id"].to_numpy(np.int64).tobytes(), np.ascontiguousarray(matrix).tobytes()]
                    yield pd.DataFrame([values], columns=[*keys, "dimensions", f"{prefix}_ids", f"{prefix}_matrix"])

    schema = "".join(f"{k} long, " for k in keys) + f"dimensions int, {prefix}_ids binary, {prefix}_matrix binary"
    return vectors.select(*keys, "vec_id", "vector", F.size("vector").alias("dimensions")).mapInPandas(pack, schema)


class _Best:
    """The best ``k`` candidates so far for each query of a block."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, matrix.T, k
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = np.zeros((len(self.ids), len(ids)))
        for at in range(0, len(vectors), DIMENSIONS_AT_ONCE):
            end = at + DIMENSIONS_AT_ONCE
            scores += self.queries[:, at:end] @ vectors[at:end]
            rest = np.outer(np.linalg.norm(self.queries[:, end:], axis=1), np.linalg.norm(vectors[end:], axis=0))
            # The margin covers the rounding of the norms; the scores themselves are whole numbers.
            open_ = (scores + rest * (1 + 1e-9) + 1e-6 >= self.least[:, None]).any(axis=0)
            if not open_.all():
                scores, vectors, ids = scores[:, open_], vectors[:, open_], ids[open_]
        scores[self.ids[:, None] == ids[None, :]] = -np.inf
        for q, row in enumerate(scores):
            near = np.flatnonzero((row >= self.least[q]) & (row > -np.inf))
            if len(near) > self.k:
                near = near[row[near] >= np.partition(row[near], -self.k)[-self.k]]
            values, places = np.concatenate([self.found[q][0], row[near]]), np.concatenate([self.found[q][1], ids[near]])
            order = np.lexsort((places, -values))[: self.k]
            self.found[q] = values[order], places[order]
            if len(order) == self.k:
                self.least[q] = values[order[-1]]

    def rows(self) -> pd.DataFrame:
        sizes = [len(v) for v, _ in self.found]
        return pd.DataFrame(
            {
                "query_id": np.repeat(self.ids, sizes),
                "vec_id": np.concatenate([p for _, p in self.found]),
                "score": np.concatenate([v for v, _ in self.found]).astype(np.int64),
            }
        )


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, ties to the smaller id.

    Both frames have ``(vec_id, vector)`` with whole-number components. A query
    is compared with every vector of its length but those of its own id. Null
    vectors and vectors with a null component take no part. Every block of
    queries meets every block of candidates, and what leaves a task is at most
    ``k`` rows for each of its queries.
    """
    whole = lambda df: df.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    vectors, queries = whole(vectors), whole(queries)
    parts = max(FEWEST_PARTS, vectors.count() // CANDIDATES_PER_PART + 1)
    groups = queries.count() // QUERIES_PER_BLOCK + 1
    dealt = queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).repartition("group")
    # The blocks of queries are copied to every part. Candidates, of which there are more, are moved once.
    asked = _packed(dealt, QUERIES_PER_BLOCK, "query", "group").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    offered = _packed(vectors, CANDIDATES_PER_BLOCK, "candidate").withColumn(
        "part", F.pmod(F.xxhash64("candidate_ids"), F.lit(parts)).cast("int")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, best = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.query_ids != current:
                    if best:
                        yield best.rows()
                    ids = np.frombuffer(row.query_ids, np.int64)
                    current, best = row.query_ids, _Best(ids, np.frombuffer(row.query_matrix).reshape(-1, len(ids)), k)
                ids = np.frombuffer(row.candidate_ids, np.int64)
                best.add(ids, np.frombuffer(row.candidate_matrix).reshape(-1, len(ids)))
        if best:
            yield best.rows()

    # A merge join keeps the pairs of one block of queries together.
    met = asked.join(offered.hint("merge"), ["part", "dimensions"]).select(
        "query_ids", "query_matrix", "candidate_ids", "candidate_matrix"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by the inner product of components in steps of 1/64."""
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    vectors = read_table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")
    )
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
