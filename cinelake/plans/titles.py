"""Questions about the title facts and the alternative titles on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import genre_names
from cinelake.operators.dedup import distinct_counts_per_key
from cinelake.operators.ranking import top_n
from cinelake.plans.catalog import distinct_akas, distinct_basics
from cinelake.sources.tables import read_akas, read_basics

LONGEST_FILMS_SIZE = 100
MOST_LOCALISED_SIZE = 100


def _films(basics_df: DataFrame) -> DataFrame:
    return basics_df.where((F.col("titleType") == "movie") & F.col("runtimeMinutes").isNotNull())


# ------------------------------------------------------------------ runtimes


def longest_films_report(basics_df: DataFrame, limit: int = LONGEST_FILMS_SIZE) -> DataFrame:
    """The ``limit`` longest films, ties broken by ``tconst`` in binary order."""
    ranked = top_n(_films(basics_df), [F.col("runtimeMinutes").desc(), F.col("tconst").asc()], limit)
    return ranked.select("rank", "tconst", "primaryTitle", "startYear", "runtimeMinutes")


def longest_films(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 longest films in the title facts."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "primaryTitle", "startYear", "runtimeMinutes"])
    return longest_films_report(basics)


LONGEST_FILMS_SQL = """
WITH b AS (SELECT DISTINCT * FROM title_basics WHERE titleType = 'movie' AND runtimeMinutes IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY runtimeMinutes DESC, tconst) AS INT) AS rank,
       tconst, primaryTitle, startYear, runtimeMinutes
FROM b ORDER BY runtimeMinutes DESC, tconst LIMIT 100
"""


def film_runtime_per_year(basics_df: DataFrame) -> DataFrame:
    """Exact yearly film runtime statistics, each film once."""
    return (
        _films(basics_df)
        .groupBy("startYear")
        .agg(
            F.count(F.lit(1)).alias("films"),
            (F.sum("runtimeMinutes").cast("double") / F.count(F.lit(1))).alias("avgRuntime"),
            F.min("runtimeMinutes").alias("minRuntime"),
            F.max("runtimeMinutes").alias("maxRuntime"),
        )
    )


def avg_runtime_by_year_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean film runtime per release year over the title facts."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "startYear", "runtimeMinutes"])
    return film_runtime_per_year(basics)


AVG_RUNTIME_BY_YEAR_PER_TITLE_SQL = """
WITH b AS (SELECT DISTINCT * FROM title_basics WHERE titleType = 'movie' AND runtimeMinutes IS NOT NULL)
SELECT startYear, CAST(count(*) AS BIGINT) AS films,
       CAST(sum(runtimeMinutes) AS DOUBLE) / count(*) AS avgRuntime,
       min(runtimeMinutes) AS minRuntime, max(runtimeMinutes) AS maxRuntime
FROM b GROUP BY startYear
"""


def runtime_stats_per_type(basics_df: DataFrame) -> DataFrame:
    """Per title type: titles, titles with a runtime, mean, lower median and maximum runtime.

    The lower median is the smallest runtime v with at least half of the known
    runtimes at most v; ``percentile_disc`` keeps one counter per distinct
    runtime, so memory follows the number of distinct runtimes, not rows.
    """
    r = F.col("runtimeMinutes")
    return basics_df.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(r).alias("withRuntime"),
        (F.sum(r).cast("double") / F.count(r)).alias("avgRuntime"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY runtimeMinutes)").cast("int").alias("medianRuntime"),
        F.max(r).alias("maxRuntime"),
    )


def runtime_stats_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime coverage and spread per title type."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "runtimeMinutes"])
    return runtime_stats_per_type(basics)


RUNTIME_STATS_BY_TYPE_SQL = """
WITH b AS (SELECT DISTINCT * FROM title_basics)
SELECT titleType, CAST(count(*) AS BIGINT) AS titles, CAST(count(runtimeMinutes) AS BIGINT) AS withRuntime,
       CAST(sum(runtimeMinutes) AS DOUBLE) / count(runtimeMinutes) AS avgRuntime,
       CAST(quantile_disc(runtimeMinutes, 0.5) AS INT) AS medianRuntime,
       max(runtimeMinutes) AS maxRuntime
FROM b GROUP BY titleType
"""

# ------------------------------------------------------------------ counting


def titles_per_year_type(basics_df: DataFrame) -> DataFrame:
    return basics_df.groupBy("startYear", "titleType").agg(F.countDistinct("tconst").alias("titles"))


def titles_per_year_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Number of titles per release year and title type."""
    return titles_per_year_type(read_basics(spark, folder).select("tconst", "startYear", "titleType"))


TITLES_PER_YEAR_AND_TYPE_SQL = """
SELECT startYear, titleType, CAST(count(DISTINCT tconst) AS BIGINT) AS titles
FROM title_basics GROUP BY startYear, titleType
"""


def titles_and_films_per_genre(basics_df: DataFrame) -> DataFrame:
    """Per genre name (NULL when a title has none): titles and films naming it."""
    per_genre = basics_df.select(
        "tconst", "titleType", F.explode_outer(genre_names("genres")).alias("genre")
    )
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("titleType") == "movie", F.lit(1))).alias("films"),
    )


def titles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Number of titles and of films per genre."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "genres"])
    return titles_and_films_per_genre(basics)


TITLES_PER_GENRE_SQL = """
WITH b AS (SELECT DISTINCT tconst, titleType, genres FROM title_basics),
     g AS (SELECT tconst, titleType, unnest(CASE WHEN genres IS NULL THEN [NULL]
                  ELSE list_distinct(string_split(genres, ',')) END) AS genre FROM b)
SELECT genre, CAST(count(DISTINCT tconst) AS BIGINT) AS titles,
       CAST(count(DISTINCT CASE WHEN titleType = 'movie' THEN tconst END) AS BIGINT) AS films
FROM g GROUP BY genre
"""


def primary_original_mismatches(basics_df: DataFrame) -> DataFrame:
    """Per title type: titles, titles with both names, and those whose names differ."""
    both = F.col("primaryTitle").isNotNull() & F.col("originalTitle").isNotNull()
    return basics_df.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(both, F.lit(1))).alias("comparable"),
        F.count(F.when(both & (F.col("primaryTitle") != F.col("originalTitle")), F.lit(1))).alias("differing"),
    )


def primary_original_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per title type, how many display titles differ from the original title."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "primaryTitle", "originalTitle"])
    return primary_original_mismatches(basics)


PRIMARY_ORIGINAL_MISMATCH_SQL = """
WITH b AS (SELECT DISTINCT * FROM title_basics)
SELECT titleType, CAST(count(*) AS BIGINT) AS titles,
       CAST(count(*) FILTER (WHERE primaryTitle IS NOT NULL AND originalTitle IS NOT NULL) AS BIGINT) AS comparable,
       CAST(count(*) FILTER (WHERE primaryTitle <> originalTitle) AS BIGINT) AS differing
FROM b GROUP BY titleType
"""

# ------------------------------------------------------ alternative titles


def localisation_ranking(akas_df: DataFrame, limit: int = MOST_LOCALISED_SIZE) -> DataFrame:
    """Titles ranked by distinct regions, then distinct rows, then ``titleId``."""
    per_title = distinct_counts_per_key(akas_df, "titleId", ["region", "language"]).select(
        "titleId",
        F.col("region").alias("regions"),
        F.col("language").alias("languages"),
        F.col("rows").alias("akasRows"),
    )
    order = [F.col("regions").desc(), F.col("akasRows").desc(), F.col("titleId").asc()]
    return top_n(per_title, order, limit).select("rank", "titleId", "regions", "languages", "akasRows")


def most_localised_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 titles released under the most regions."""
    return localisation_ranking(distinct_akas(read_akas(spark, folder)))


MOST_LOCALISED_TITLES_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas),
     p AS (SELECT titleId, CAST(count(DISTINCT region) AS BIGINT) AS regions,
                  CAST(count(DISTINCT language) AS BIGINT) AS languages,
                  CAST(count(*) AS BIGINT) AS akasRows
           FROM a GROUP BY titleId)
SELECT CAST(row_number() OVER (ORDER BY regions DESC, akasRows DESC, titleId) AS INT) AS rank,
       titleId, regions, languages, akasRows
FROM p ORDER BY regions DESC, akasRows DESC, titleId LIMIT 100
"""


def counts_per_region(akas_df: DataFrame) -> DataFrame:
    return akas_df.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("titleId").alias("titles"),
        F.countDistinct("language").alias("languages"),
    )


def regional_titles_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative-title rows, titles and languages per region."""
    return counts_per_region(distinct_akas(read_akas(spark, folder)))


REGIONAL_TITLES_PER_REGION_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas)
SELECT region, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT titleId) AS BIGINT) AS titles,
       CAST(count(DISTINCT language) AS BIGINT) AS languages
FROM a GROUP BY region
"""


def counts_per_region_language(akas_df: DataFrame) -> DataFrame:
    return akas_df.groupBy("region", "language").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("titleId").alias("titles")
    )


def region_language_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each region and language appear together."""
    return counts_per_region_language(distinct_akas(read_akas(spark, folder)))


REGION_LANGUAGE_PAIRS_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas)
SELECT region, language, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT titleId) AS BIGINT) AS titles
FROM a GROUP BY region, language
"""
