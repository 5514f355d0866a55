"""Data-quality reports on the delivered catalogue and vote tables.

They show what the catalogue join drops or repeats (orphans on either side,
films without or with several original rows, numbering gaps, redelivered
rows) and track nulls from one delivery to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import is_original
from cinelake.operators.dedup import stored_and_distinct_counts
from cinelake.plans.catalog import distinct_akas, distinct_basics, join_catalogue
from cinelake.sources.tables import (
    DUMP_LINES,
    RATING_EVENTS,
    TITLE_AKAS,
    TITLE_BASICS,
    read_akas,
    read_basics,
    read_dump_lines,
    read_rating_events,
)

# ---------------------------------------------------------------- row counts


def row_counts(akas_df: DataFrame, basics_df: DataFrame) -> DataFrame:
    """Stored and distinct rows of both inputs and of their inner join.

    One shuffle per input, on its key, yields per-key stored and distinct
    counts; a full outer join of the two per-key tables and one aggregation
    give every figure, so each input is read once. The stored join's size is a
    sum over keys of (akas rows x basics rows), so repeated rows are never
    multiplied out. Distinct join rows are the distinct akas rows whose key has
    a basics row, since a title's basics rows are copies of each other.
    """
    a = stored_and_distinct_counts(akas_df, "titleId").select(
        F.col("titleId").alias("key"), F.col("storedRows").alias("aStored"), F.col("distinctRows").alias("aDistinct")
    )
    b = stored_and_distinct_counts(basics_df, "tconst").select(
        F.col("tconst").alias("key"), F.col("storedRows").alias("bStored"), F.col("distinctRows").alias("bDistinct")
    )
    both = a.join(b, a["key"] == b["key"], "full_outer")
    matched = F.col("aStored").isNotNull() & F.col("bStored").isNotNull()

    def total(c) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    sums = both.agg(
        total("aStored").alias("aStored"),
        total("aDistinct").alias("aDistinct"),
        total("bStored").alias("bStored"),
        total("bDistinct").alias("bDistinct"),
        total(F.when(matched, F.col("aStored") * F.col("bStored"))).alias("jStored"),
        total(F.when(matched, F.col("aDistinct"))).alias("jDistinct"),
    )
    rows = F.array(
        F.struct(F.lit(TITLE_AKAS).alias("dataset"), F.col("aStored").alias("rows"), F.col("aDistinct").alias("distinctRows")),
        F.struct(F.lit(TITLE_BASICS).alias("dataset"), F.col("bStored").alias("rows"), F.col("bDistinct").alias("distinctRows")),
        F.struct(F.lit("titles").alias("dataset"), F.col("jStored").alias("rows"), F.col("jDistinct").alias("distinctRows")),
    )
    return sums.select(F.explode(rows).alias("r")).select("r.dataset", "r.rows", "r.distinctRows")


def catalog_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the two catalogue inputs and of their join, stored and distinct."""
    return row_counts(read_akas(spark, folder), read_basics(spark, folder))


CATALOG_ROW_COUNTS_SQL = """
SELECT 'title_akas' AS dataset, (SELECT CAST(count(*) AS BIGINT) FROM title_akas) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM title_akas)) AS distinctRows
UNION ALL
SELECT 'title_basics', (SELECT CAST(count(*) AS BIGINT) FROM title_basics),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM title_basics))
UNION ALL
SELECT 'titles',
       (SELECT CAST(count(*) AS BIGINT) FROM title_akas a JOIN title_basics b ON a.titleId = b.tconst),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT a.*, b.titleType, b.primaryTitle,
               b.originalTitle, b.isAdult, b.startYear, b.endYear, b.runtimeMinutes, b.genres
               FROM title_akas a JOIN title_basics b ON a.titleId = b.tconst))
"""

# ------------------------------------------------------------------ orphans


def orphan_akas(akas_df: DataFrame, basics_df: DataFrame) -> DataFrame:
    """Per akas key without a basics row: stored and distinct rows."""
    keys = basics_df.select("tconst").where(F.col("tconst").isNotNull())
    counts = stored_and_distinct_counts(akas_df, "titleId")
    return counts.join(keys, counts["titleId"] == keys["tconst"], "left_anti").select(
        "titleId", "storedRows", "distinctRows"
    )


def akas_without_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative-title keys that no title-facts row carries."""
    return orphan_akas(read_akas(spark, folder), read_basics(spark, folder))


AKAS_WITHOUT_BASICS_SQL = """
WITH s AS (SELECT titleId, count(*) AS n FROM title_akas GROUP BY titleId),
     d AS (SELECT titleId, count(*) AS n FROM (SELECT DISTINCT * FROM title_akas) GROUP BY titleId)
SELECT s.titleId, CAST(s.n AS BIGINT) AS storedRows, CAST(d.n AS BIGINT) AS distinctRows
FROM s JOIN d ON s.titleId IS NOT DISTINCT FROM d.titleId
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = s.titleId)
"""


def orphan_basics(basics_df: DataFrame, akas_df: DataFrame) -> DataFrame:
    """Distinct titles without any alternative-title row."""
    keys = akas_df.select("titleId").where(F.col("titleId").isNotNull())
    titles = distinct_basics(basics_df, ["titleType"])
    return titles.join(keys, titles["tconst"] == keys["titleId"], "left_anti").select("tconst", "titleType")


def basics_without_akas(spark: SparkSession, folder: str) -> DataFrame:
    """Titles in the title facts with no alternative-title row."""
    return orphan_basics(read_basics(spark, folder), read_akas(spark, folder))


BASICS_WITHOUT_AKAS_SQL = """
SELECT DISTINCT tconst, titleType FROM title_basics b
WHERE NOT EXISTS (SELECT 1 FROM title_akas a WHERE a.titleId = b.tconst)
"""

# --------------------------------------------------------- original rows


def films_without_original(catalogue_df: DataFrame) -> DataFrame:
    """Films none of whose catalogue rows is an original-title row."""
    return (
        catalogue_df.where(F.col("titleType") == "movie")
        .groupBy("titleId")
        .agg(
            F.count(F.lit(1)).alias("akasRows"),
            F.count(F.when(F.col("isOriginalTitle").isNull(), F.lit(1))).alias("nullFlags"),
            F.max(F.when(is_original(), 1).otherwise(0)).alias("hasOriginal"),
        )
        .where(F.col("hasOriginal") == 0)
        .select("titleId", "akasRows", "nullFlags")
    )


def films_missing_original_row(spark: SparkSession, folder: str) -> DataFrame:
    """Films that can never appear in the retitled-films report for lack of an original row."""
    akas = distinct_akas(read_akas(spark, folder))
    basics = distinct_basics(read_basics(spark, folder), ["titleType"])
    return films_without_original(join_catalogue(akas, basics))


FILMS_MISSING_ORIGINAL_ROW_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas),
     b AS (SELECT DISTINCT * FROM title_basics),
     t AS (SELECT a.* FROM a JOIN b ON a.titleId = b.tconst WHERE b.titleType = 'movie')
SELECT titleId, CAST(count(*) AS BIGINT) AS akasRows,
       CAST(count(*) FILTER (WHERE isOriginalTitle IS NULL) AS BIGINT) AS nullFlags
FROM t GROUP BY titleId
HAVING count(*) FILTER (WHERE isOriginalTitle = 1) = 0
"""


def several_originals(akas_df: DataFrame) -> DataFrame:
    """Titles with two or more distinct original-title rows."""
    return (
        akas_df.where(is_original())
        .groupBy("titleId")
        .agg(F.count(F.lit(1)).alias("originals"), F.countDistinct("title").alias("distinctTitles"))
        .where(F.col("originals") >= 2)
    )


def titles_with_several_originals(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose several original rows make the literal report repeat them."""
    return several_originals(distinct_akas(read_akas(spark, folder)))


TITLES_WITH_SEVERAL_ORIGINALS_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas WHERE isOriginalTitle = 1)
SELECT titleId, CAST(count(*) AS BIGINT) AS originals, CAST(count(DISTINCT title) AS BIGINT) AS distinctTitles
FROM a GROUP BY titleId HAVING count(*) >= 2
"""

# ---------------------------------------------------------------- numbering


def ordering_problems(akas_df: DataFrame) -> DataFrame:
    """Titles whose distinct rows are not numbered exactly 1..n.

    Two aggregations on the ``titleId`` partitioning: first per (title,
    ordering), then per title, which counts distinct orderings without a
    distinct-aggregate expansion.
    """
    per_number = akas_df.groupBy("titleId", "ordering").agg(F.count(F.lit(1)).alias("n"))
    per_title = per_number.groupBy("titleId").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.min("ordering").alias("minOrdering"),
        F.max("ordering").alias("maxOrdering"),
        F.count("ordering").alias("distinctOrderings"),
        F.coalesce(F.sum(F.when(F.col("ordering").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nullOrderings"),
    )
    numbered_1_to_n = (
        (F.col("nullOrderings") == 0)
        & (F.col("minOrdering") == 1)
        & (F.col("maxOrdering") == F.col("rows"))
        & (F.col("distinctOrderings") == F.col("rows"))
    )
    return per_title.where(~numbered_1_to_n)


def ordering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose alternative titles are not numbered 1, 2, ..., n."""
    return ordering_problems(distinct_akas(read_akas(spark, folder)))


ORDERING_GAPS_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas),
     p AS (SELECT titleId, CAST(count(*) AS BIGINT) AS rows, min(ordering) AS minOrdering,
                  max(ordering) AS maxOrdering, CAST(count(DISTINCT ordering) AS BIGINT) AS distinctOrderings,
                  CAST(count(*) FILTER (WHERE ordering IS NULL) AS BIGINT) AS nullOrderings
           FROM a GROUP BY titleId)
SELECT * FROM p
WHERE NOT (nullOrderings = 0 AND minOrdering = 1 AND maxOrdering = rows AND distinctOrderings = rows)
"""

# --------------------------------------------------------------- duplicates


def _extra_copies(df: DataFrame, table: str, key: str) -> DataFrame:
    counts = stored_and_distinct_counts(df, key)
    return counts.select(
        F.lit(table).alias("tableName"),
        F.col(key).cast("string").alias("keyValue"),
        (F.col("storedRows") - F.col("distinctRows")).cast("bigint").alias("extraCopies"),
    ).where(F.col("extraCopies") > 0)


def duplicate_rows(basics_df: DataFrame, akas_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Per table and first-column value: stored rows minus distinct rows, when positive."""
    return (
        _extra_copies(basics_df, TITLE_BASICS, "tconst")
        .unionByName(_extra_copies(akas_df, TITLE_AKAS, "titleId"))
        .unionByName(_extra_copies(events_df, RATING_EVENTS, "eventId"))
    )


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once in the three delivered tables."""
    return duplicate_rows(read_basics(spark, folder), read_akas(spark, folder), read_rating_events(spark, folder))


DUPLICATE_ROWS_REPORT_SQL = """
WITH s AS (
  SELECT 'title_basics' AS tableName, CAST(tconst AS VARCHAR) AS keyValue,
         count(*) - count(DISTINCT (tconst, titleType, primaryTitle, originalTitle, isAdult, startYear,
                                    endYear, runtimeMinutes, genres)) AS extra
  FROM title_basics GROUP BY tconst
  UNION ALL
  SELECT 'title_akas', CAST(titleId AS VARCHAR),
         count(*) - count(DISTINCT (titleId, ordering, title, region, language, types, attributes,
                                    isOriginalTitle))
  FROM title_akas GROUP BY titleId
  UNION ALL
  SELECT 'rating_events', CAST(eventId AS VARCHAR),
         count(*) - count(DISTINCT (eventId, ts, tconst, rating))
  FROM rating_events GROUP BY eventId)
SELECT tableName, keyValue, CAST(extra AS BIGINT) AS extraCopies FROM s WHERE extra > 0
"""

# --------------------------------------------------------------- null profile


def _null_profile(df: DataFrame, table: str) -> DataFrame:
    """One scan of ``df``: stored rows and the null count of every column, unpivoted."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in df.columns],
    )
    return counts.unpivot("__rows", df.columns, "columnName", "nulls").select(
        F.lit(table).alias("tableName"),
        "columnName",
        F.col("__rows").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts per table and column, as stored."""
    frames = [_null_profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column for every delivered table."""
    return null_counts(
        {
            TITLE_BASICS: read_basics(spark, folder),
            TITLE_AKAS: read_akas(spark, folder),
            RATING_EVENTS: read_rating_events(spark, folder),
            DUMP_LINES: read_dump_lines(spark, folder),
        }
    )


def _null_profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS tableName, '{c}' AS columnName, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _null_profile_sql(TITLE_BASICS, ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                                         "startYear", "endYear", "runtimeMinutes", "genres"]),
        _null_profile_sql(TITLE_AKAS, ["titleId", "ordering", "title", "region", "language", "types",
                                       "attributes", "isOriginalTitle"]),
        _null_profile_sql(RATING_EVENTS, ["eventId", "ts", "tconst", "rating"]),
        _null_profile_sql(DUMP_LINES, ["file", "lineNo", "line"]),
    ]
)
