"""How votes arrive: their delay, and title keys that were written badly.

One title draws about a tenth of all votes, so title keys are checked once per
distinct key, never per vote.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import utc_date
from cinelake.plans.ratings import valid_votes
from cinelake.sinks.lake import write_parquet
from cinelake.sources.tables import read_basics, read_rating_events, read_table
from cinelake.workspace import fresh_folder

MICROS_PER_SECOND = 1_000_000
HOUR = 3600 * MICROS_PER_SECOND
DAY = 24 * HOUR


def late_votes_per_day(votes: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC day of arrival: votes, those an hour and a day behind their vote time, and the longest delay.

    A redelivered vote arrived when its first receipt was written.
    """
    arrivals = receipts.groupBy("eventId").agg(F.min("receivedAt").alias("arrival"))
    delay = F.unix_micros("arrival") - F.unix_micros("ts")
    return (
        votes.join(arrivals, "eventId")
        .select(utc_date("arrival").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.count_if(F.col("delay") >= HOUR).alias("hourLate"),
            F.count_if(F.col("delay") >= DAY).alias("dayLate"),
            F.expr(f"greatest(max(delay), 0L) div {MICROS_PER_SECOND}").alias("maxDelaySeconds"),
        )
    )


def rating_events_late_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far votes lag behind, to size how long the state of a time window must be kept."""
    return late_votes_per_day(
        valid_votes(read_rating_events(spark, folder), ["ts"]), read_table(spark, folder, "rating_receipts")
    )


RATING_EVENTS_LATE_REPORT_SQL = """
WITH v AS (SELECT DISTINCT eventId, ts FROM rating_events
           WHERE ts IS NOT NULL AND tconst IS NOT NULL AND rating BETWEEN 1 AND 10),
     r AS (SELECT eventId, min(receivedAt) AS arrival FROM rating_receipts GROUP BY eventId),
     d AS (SELECT CAST(arrival AS DATE) AS day, epoch_us(arrival) - epoch_us(ts) AS delay FROM v JOIN r USING (eventId))
SELECT day, count(*) AS votes, count(*) FILTER (delay >= 3600000000) AS hourLate,
       count(*) FILTER (delay >= 86400000000) AS dayLate, greatest(max(delay), 0) // 1000000 AS maxDelaySeconds
FROM d GROUP BY day
"""


def repaired_key(key: str) -> Column:
    """A title key without outer spaces, with A-Z in lower case and a missing ``tt`` put before bare digits."""
    tidy = F.translate(F.trim(key), ascii_uppercase, ascii_lowercase)
    return F.when(tidy.rlike(r"\A[0-9]+\z"), F.concat(F.lit("tt"), tidy)).otherwise(tidy)


def with_repaired_keys(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Votes with ``known`` (their key names a title) and ``repairedTconst`` (the title meant by an unknown key)."""
    titles = basics.select(F.col("tconst").alias("repairedTconst")).distinct()
    keys = votes.select("tconst").distinct()
    unknown = keys.join(titles, F.col("tconst") == F.col("repairedTconst"), "left_anti")
    repairs = (
        unknown.withColumn("meant", repaired_key("tconst"))
        .join(titles, F.col("meant") == F.col("repairedTconst"), "left")
        .select("tconst", "repairedTconst", F.lit(False).alias("known"))
    )
    return votes.join(repairs, "tconst", "left").select(
        "eventId", "ts", "tconst", "rating", "repairedTconst", F.coalesce("known", F.lit(True)).alias("known")
    )


def repair_votes(spark: SparkSession, votes: DataFrame, basics: DataFrame, root: str) -> DataFrame:
    """Write each vote to ``clean`` under its right key or, beyond repair, to ``quarantine`` as delivered.

    Returns the votes whose key named no title. The checked votes are written
    once to ``checked``, from which the outputs and the result are read.
    """
    write_parquet(with_repaired_keys(votes, basics), f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    usable = F.col("known") | F.col("repairedTconst").isNotNull()
    right_key = F.coalesce("repairedTconst", "tconst").alias("tconst")
    write_parquet(checked.where(usable).select("eventId", "ts", right_key, "rating"), f"{root}/clean")
    write_parquet(checked.where(~usable).select("eventId", "ts", "tconst", "rating"), f"{root}/quarantine")
    return checked.where(~F.col("known")).drop("known")


def rating_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair badly written title keys, so that their votes count, and set the others aside."""
    votes = valid_votes(read_rating_events(spark, folder))
    return repair_votes(spark, votes, read_basics(spark, folder), fresh_folder(spark, "key_repair"))


RATING_KEY_REPAIR_SQL = """
WITH v AS (SELECT DISTINCT eventId, ts, tconst, rating FROM rating_events
           WHERE ts IS NOT NULL AND tconst IS NOT NULL AND rating BETWEEN 1 AND 10),
     k AS (SELECT *, translate(trim(tconst, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
           FROM v WHERE tconst NOT IN (SELECT tconst FROM title_basics)),
     m AS (SELECT *, CASE WHEN regexp_full_match(tidy, '[0-9]+') THEN 'tt' || tidy ELSE tidy END AS meant FROM k)
SELECT eventId, ts, tconst, rating,
       CASE WHEN meant IN (SELECT tconst FROM title_basics) THEN meant END AS repairedTconst
FROM m
"""
