"""One row per title for dashboards, and the lookup from names to titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import differs_exactly, is_regional
from cinelake.functions.text import normalised
from cinelake.plans.catalog import distinct_akas, distinct_basics
from cinelake.plans.ratings import mean_rating, valid_votes, vote_totals
from cinelake.sinks.lake import write_parquet
from cinelake.sources.tables import read_akas, read_basics, read_rating_events
from cinelake.workspace import fresh_folder

FACTS = ["tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres"]


def title_overview(basics: DataFrame, akas: DataFrame, votes: DataFrame) -> DataFrame:
    """Facts, localisation and ratings of every title, rated or not.

    Alternative titles and votes are each reduced to one row per title before
    they meet, so neither multiplies the other.
    """
    titles = distinct_basics(basics, [*FACTS, "originalTitle"])
    retitled = F.when(is_regional() & differs_exactly("title", "originalTitle"), F.col("region"))
    localised = (
        titles.join(distinct_akas(akas), F.col("tconst") == F.col("titleId"), "left")
        .groupBy(*titles.columns)
        .agg(
            F.count("titleId").alias("akasRows"),
            F.size(F.collect_set("region")).cast("bigint").alias("regions"),
            F.size(F.collect_set(retitled)).cast("bigint").alias("retitledRegions"),
        )
    )
    return localised.join(vote_totals(votes), "tconst", "left").select(
        *FACTS,
        "akasRows",
        "regions",
        "retitledRegions",
        F.coalesce("votes", F.lit(0).cast("bigint")).alias("votes"),
        mean_rating().alias("avgRating"),
    )


def title_overview_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the overview as a lake table, replacing what the folder held; returns it read back."""
    path = f"{fresh_folder(spark, 'overview')}/titles"
    votes = valid_votes(read_rating_events(spark, folder), ["tconst", "rating"])
    write_parquet(title_overview(read_basics(spark, folder), read_akas(spark, folder), votes), path)
    return spark.read.parquet(path)


TITLE_OVERVIEW_SQL = """
WITH b AS (SELECT DISTINCT * FROM title_basics),
     a AS (SELECT titleId, count(*) AS akasRows, count(DISTINCT region) AS regions,
                  count(DISTINCT region) FILTER (isOriginalTitle <> 1 AND title <> originalTitle) AS retitledRegions
           FROM (SELECT DISTINCT * FROM title_akas) x JOIN (SELECT tconst, originalTitle FROM b) o ON titleId = tconst
           GROUP BY titleId),
     v AS (SELECT tconst, count(*) AS votes, sum(rating)::DOUBLE / count(*) AS avgRating
           FROM (SELECT DISTINCT eventId, tconst, rating FROM rating_events
                 WHERE ts IS NOT NULL AND tconst IS NOT NULL AND rating BETWEEN 1 AND 10) GROUP BY tconst)
SELECT b.tconst, titleType, primaryTitle, startYear, runtimeMinutes, genres, coalesce(akasRows, 0) AS akasRows,
       coalesce(regions, 0) AS regions, coalesce(retitledRegions, 0) AS retitledRegions,
       coalesce(votes, 0) AS votes, avgRating
FROM b LEFT JOIN a ON b.tconst = a.titleId LEFT JOIN v ON b.tconst = v.tconst
"""


def name_index(basics: DataFrame, akas: DataFrame) -> DataFrame:
    """Every normalised name with the titles known by it, and how many titles share it."""
    titles = distinct_basics(basics, ["primaryTitle", "originalTitle"])
    own = titles.select(
        "tconst",
        F.inline(
            F.array(
                F.struct(F.col("primaryTitle").alias("name"), F.lit(True).alias("isPrimary")),
                F.struct(F.col("originalTitle").alias("name"), F.lit(False).alias("isPrimary")),
            )
        ),
    )
    known = akas.join(titles.select("tconst"), F.col("titleId") == F.col("tconst"), "left_semi")
    names = own.unionByName(known.select(F.col("titleId").alias("tconst"), F.col("title").alias("name"), F.lit(False).alias("isPrimary")))
    # Written once: the count per name and the pairs both read it.
    pairs = (
        names.where("name IS NOT NULL")
        .withColumn("name", normalised("name"))
        .where("name <> ''")
        .groupBy("name", "tconst")
        .agg(F.max("isPrimary").alias("isPrimary"))
        .checkpoint()
    )
    return pairs.join(pairs.groupBy("name").agg(F.count(F.lit(1)).alias("titles")), "name")


def title_name_index(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup that matches feeds and searches which name films by text."""
    return name_index(read_basics(spark, folder), read_akas(spark, folder))
