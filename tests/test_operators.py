from pyspark.sql import functions as F

from cinelake.operators.dedup import distinct_counts_per_key, stored_and_distinct_counts
from cinelake.operators.joins import broadcast_if_small, salted_lookup


def test_salted_lookup_equals_plain_join(spark):
    # Made-up facts for the test: key "h" holds a third of the rows, "x" has no dimension row.
    facts = spark.createDataFrame(
        [(i, "h" if i % 3 == 0 else f"k{i % 7}") for i in range(600)] + [(1000, "x")], "id long, k string"
    )
    dim = spark.createDataFrame([("h", "hot")] + [(f"k{i}", f"v{i}") for i in range(7)], "k string, v string")
    hot = spark.createDataFrame([("h",), ("k1",)], "k string")
    plain = sorted(tuple(r) for r in facts.join(dim, "k").select("id", "k", "v").collect())
    salted = sorted(tuple(r) for r in salted_lookup(facts, dim, "k", "id", hot, 8).select("id", "k", "v").collect())
    assert plain == salted
    assert sorted(tuple(r) for r in salted_lookup(facts, dim, "k", "id", None).select("id", "k", "v").collect()) == plain


def test_salted_lookup_spreads_hot_key(spark):
    facts = spark.createDataFrame([(i, "h") for i in range(800)], "id long, k string")
    dim = spark.createDataFrame([("h", "hot")], "k string, v string")
    hot = spark.createDataFrame([("h",)], "k string")
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        # Force a shuffle join as on large inputs, where neither side is broadcast.
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        salted = salted_lookup(facts, dim, "k", "id", hot, 8)
        plain = facts.join(dim, "k")
        salted_tasks = salted.groupBy(F.spark_partition_id().alias("p")).count().collect()
        plain_tasks = plain.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    assert len(plain_tasks) == 1
    assert len(salted_tasks) > 4


def test_broadcast_if_small_checks_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert broadcast_if_small(small, 100) is not small
    assert broadcast_if_small(big, 100) is big


def test_counts_with_nulls_and_copies(spark):
    # Made-up rows for the test, with exact copies and NULLs.
    rows = [("t1", 1, None), ("t1", 1, None), ("t1", 2, "a"), ("t2", None, None), (None, 1, "b")]
    df = spark.createDataFrame(rows, "k string, o int, x string")
    counts = {r.k: (r.storedRows, r.distinctRows) for r in stored_and_distinct_counts(df, "k").collect()}
    assert counts == {"t1": (3, 2), "t2": (1, 1), None: (1, 1)}
    distinct = {r.k: (r.rows, r.o, r.x) for r in distinct_counts_per_key(df.distinct(), "k", ["o", "x"]).collect()}
    assert distinct["t1"] == (2, 2, 1) and distinct["t2"] == (1, 0, 0)


def test_frequent_keys_exact(spark):
    from cinelake.operators.joins import frequent_keys

    # Made-up keys for the test: "a" 50%, "b" 10%, "c" 2%, the rest 38 singletons, one NULL.
    rows = [("a",)] * 50 + [("b",)] * 10 + [("c",)] * 2 + [(f"z{i}",) for i in range(38)] + [(None,)]
    df = spark.createDataFrame(rows, "k string")
    assert {r.k for r in frequent_keys(df, "k", 0.05).collect()} == {"a", "b"}
    assert {r.k for r in frequent_keys(df, "k", 0.02).collect()} == {"a", "b", "c"}


def test_salted_lookup_joins_as_usual_with_a_long_hot_list(spark):
    from cinelake.operators import joins

    facts = spark.createDataFrame([(1, "a")], "id long, k string")
    dim = spark.createDataFrame([("a", "x")], "k string, v string")
    too_many = spark.range(joins.MAX_HOT_KEYS + 1).selectExpr("CAST(id AS STRING) AS k")
    found = salted_lookup(facts, dim, "k", "id", too_many)
    assert [(r.k, r.id, r.v) for r in found.collect()] == [("a", 1, "x")]
