"""Titles that trended at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import utc_date
from cinelake.operators.ranking import top_n_per_group
from cinelake.plans.catalog import distinct_basics
from cinelake.plans.ratings import valid_votes
from cinelake.sources.tables import read_basics, read_rating_events

#: How many titles trend on a day.
TRENDING = 100


def trending_days(votes: DataFrame, basics: DataFrame, n: int = TRENDING) -> DataFrame:
    """``(tconst, day, spell)`` for the ``n`` most-voted known titles of each day.

    A spell is an unbroken run of days, named by a date that only its days have in common.
    """
    daily = votes.groupBy(utc_date("ts").alias("day"), "tconst").agg(F.count(F.lit(1)).alias("votes"))
    known = daily.join(basics.select("tconst"), "tconst", "left_semi")
    top = top_n_per_group(known, ["day"], [F.col("votes").desc(), F.col("tconst")], n)
    place = F.row_number().over(Window.partitionBy("tconst").orderBy("day"))
    return top.select("tconst", "day", F.date_sub("day", place).alias("spell"))


def trending_together(days: DataFrame) -> DataFrame:
    """Each pair of titles with the days that their spells share.

    Spells meet day by day, where at most as many titles trend as are ranked, so
    neither long spells nor lasting favourites gather in one task.
    """
    days = days.checkpoint()
    sides = [days.select("day", F.col("tconst").alias(f"tconst{i}"), F.col("spell").alias(f"spell{i}")) for i in (1, 2)]
    return (
        sides[0]
        .join(sides[1], "day")
        .where("tconst1 < tconst2")
        .groupBy("tconst1", "tconst2", "spell1", "spell2")
        .agg(F.min("day").alias("fromDay"), F.max("day").alias("toDay"), F.count(F.lit(1)).cast("int").alias("days"))
        .drop("spell1", "spell2")
    )


def titles_trending_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which titles shared attention, when, and for how many days."""
    votes = valid_votes(read_rating_events(spark, folder), ["ts", "tconst"])
    return trending_together(trending_days(votes, distinct_basics(read_basics(spark, folder), [])))


TITLES_TRENDING_TOGETHER_SQL = f"""
WITH v AS (SELECT DISTINCT eventId, ts, tconst FROM rating_events
           WHERE ts IS NOT NULL AND tconst IS NOT NULL AND rating BETWEEN 1 AND 10),
     d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, tconst, count(*) AS votes
           FROM v WHERE tconst IN (SELECT tconst FROM title_basics) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY votes DESC, tconst) AS place FROM d),
     s AS (SELECT day, tconst, day - CAST(row_number() OVER (PARTITION BY tconst ORDER BY day) AS INT) AS spell
           FROM r WHERE place <= {TRENDING}),
     i AS (SELECT tconst, min(day) AS first, max(day) AS last FROM s GROUP BY tconst, spell)
SELECT a.tconst AS tconst1, b.tconst AS tconst2, greatest(a.first, b.first) AS fromDay, least(a.last, b.last) AS toDay,
       CAST(date_diff('day', greatest(a.first, b.first), least(a.last, b.last)) + 1 AS INT) AS days
FROM i a JOIN i b ON a.tconst < b.tconst AND a.first <= b.last AND b.first <= a.last
"""
