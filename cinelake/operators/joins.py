"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that a side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``). Beyond the bound the
    frame is returned unmarked and the planner falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Most hot keys that :func:`salted_lookup` broadcasts; with more, no key draws a large share.
MAX_HOT_KEYS = 10_000


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: DataFrame | None,
    salts: int | None = None,
) -> DataFrame:
    """Inner many-to-one join of ``facts`` to ``dimension`` (one row per key)
    that spreads the rows of hot keys over ``salts`` tasks (all shuffle partitions by default).

    ``hot_keys`` lists the few keys that draw a large share of ``facts`` (for
    example :func:`frequent_keys`, whose size is bounded by the inverse of its
    share threshold); it is broadcast after a bounded count confirms it holds
    at most ``MAX_HOT_KEYS`` rows; a longer list means an ordinary join. A hot key's facts get a
    salt from ``spread_by`` (an evenly spread integer column), and only its
    dimension row is repeated once per salt. Other keys join as usual. Works
    on streaming facts with a static dimension, where adaptive skew handling
    is not available.
    """
    if hot_keys is None or hot_keys.limit(MAX_HOT_KEYS + 1).count() > MAX_HOT_KEYS:
        return facts.join(dimension, key)
    salts = salts or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys.select(key).withColumn("__hot", F.lit(True)))
    salted_facts = facts.join(hot, key, "left").withColumn(
        "__salt",
        F.when(F.col("__hot"), F.pmod(F.col(spread_by), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    ).drop("__hot")
    salted_dimension = dimension.join(hot, key, "left").withColumn(
        "__salt",
        F.explode(
            F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("__hot")
    return salted_facts.join(salted_dimension, [key, "__salt"]).drop("__salt")


def frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the non-null rows, exactly.

    Counting uses map-side partial aggregation, so a hot key costs one row per
    input partition. At most ``1 / share`` keys can qualify, which bounds the
    result for broadcasting.
    """
    # The per-key counts (far fewer rows than ``df``) are checkpointed to the
    # shared checkpoint folder, so the total and the filter read them back
    # instead of scanning ``df`` twice.
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(key)
