"""Ratings analytics over the vote table, batch form.

A vote is a ``rating_events`` row counted once per ``eventId``, with a time, a
title key and a rating from 1 to 10. One title draws about a tenth of all
votes, so every question that joins votes to titles first reduces votes to
one row per title (or per title and rating) with partial aggregation on the
map side. The hot title then costs one row per input partition, and the join
that follows is between per-title tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import genre_names, is_valid_vote, utc_date
from cinelake.operators.ranking import top_n, top_n_per_group
from cinelake.plans.catalog import distinct_basics
from cinelake.sources.tables import read_akas, read_basics, read_rating_events

TOP_RATED_SIZE = 10
TOP_RATED_MIN_VOTES_SIZE = 100
GENRE_TOP_SIZE = 5
TRENDING_SIZE = 10
MIN_VOTES = 100
HEAVY_SHARE = 0.01
APPROX_DISTINCT_RSD = 0.01

_VOTES_SQL = """
WITH v AS (SELECT DISTINCT * FROM rating_events
           WHERE ts IS NOT NULL AND tconst IS NOT NULL AND rating BETWEEN 1 AND 10),
     b AS (SELECT DISTINCT * FROM title_basics)
"""

_RATED_SQL = _VOTES_SQL + """,
     rated AS (SELECT * FROM b WHERE tconst IN (SELECT titleId FROM title_akas)),
     e AS (SELECT v.*, rated.titleType, rated.primaryTitle FROM v JOIN rated ON v.tconst = rated.tconst)
"""


# ----------------------------------------------------------------- building blocks


VOTE_COLUMNS = ["ts", "tconst", "rating"]


def valid_votes(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Votes counted once per event id, carrying ``columns`` besides ``eventId``.

    Redeliveries are exact copies, so the validity filter runs first and
    reaches the Parquet scan, and a hash ``distinct`` over the event id and
    the needed columns removes copies without sorting; the event id spreads
    the work evenly even when one title draws a tenth of all votes.
    """
    keep = ["eventId"] + [c for c in (columns or VOTE_COLUMNS) if c != "eventId"]
    return events.where(is_valid_vote()).select(*keep).distinct()


def rated_titles(basics: DataFrame, akas: DataFrame, columns: list[str]) -> DataFrame:
    """Title facts (one row per title) that have at least one alternative title."""
    titles = distinct_basics(basics, columns)
    keys = akas.select("titleId").where(F.col("titleId").isNotNull())
    return titles.join(keys, titles["tconst"] == keys["titleId"], "left_semi")


def vote_totals(votes: DataFrame) -> DataFrame:
    """Per title: votes, sum and range of ratings, and (when votes carry ``ts``)
    first and last vote time."""
    aggs = [
        F.count(F.lit(1)).alias("votes"),
        F.sum("rating").cast("bigint").alias("ratingSum"),
        F.min("rating").alias("minRating"),
        F.max("rating").alias("maxRating"),
    ]
    if "ts" in votes.columns:
        aggs += [F.min("ts").alias("firstVote"), F.max("ts").alias("lastVote")]
    return votes.groupBy("tconst").agg(*aggs)


def mean_rating(total: str = "ratingSum", count: str = "votes") -> Column:
    """Exact mean: one division of an exact integer sum, independent of task order."""
    return F.col(total).cast("double") / F.col(count)


def _load_votes(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return valid_votes(read_rating_events(spark, folder), columns)


# ------------------------------------------------------------------ top rated


def top_rated(votes: DataFrame, titles: DataFrame, limit: int, min_votes: int = 1) -> DataFrame:
    """Films ranked by mean rating, then votes, then key; ``titles`` holds the
    candidate films with their ``primaryTitle``."""
    totals = vote_totals(votes).where(F.col("votes") >= min_votes)
    films = titles.where(F.col("titleType") == "movie").select("tconst", "primaryTitle")
    scored = totals.join(films, "tconst").select(
        "tconst", "primaryTitle", mean_rating().alias("avgRating"), "votes"
    )
    order = [F.col("avgRating").desc(), F.col("votes").desc(), F.col("tconst").asc()]
    return top_n(scored, order, limit).select("rank", "tconst", "primaryTitle", "avgRating", "votes")


def _rated_films(spark: SparkSession, folder: str) -> DataFrame:
    return rated_titles(read_basics(spark, folder), read_akas(spark, folder), ["titleType", "primaryTitle"])


def top_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated films over the enriched votes."""
    return top_rated(_load_votes(spark, folder, ["tconst", "rating"]), _rated_films(spark, folder), TOP_RATED_SIZE)


def top_rated_movies_min_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 best-rated films among those with at least 100 votes."""
    return top_rated(
        _load_votes(spark, folder, ["tconst", "rating"]), _rated_films(spark, folder), TOP_RATED_MIN_VOTES_SIZE, MIN_VOTES
    )


def _top_rated_sql(limit: int, min_votes: int) -> str:
    return _RATED_SQL + f"""
, s AS (SELECT tconst, primaryTitle, avg(rating) AS avgRating, CAST(count(*) AS BIGINT) AS votes
        FROM e WHERE titleType = 'movie' GROUP BY tconst, primaryTitle HAVING count(*) >= {min_votes})
SELECT CAST(row_number() OVER (ORDER BY avgRating DESC, votes DESC, tconst) AS INT) AS rank,
       tconst, primaryTitle, avgRating, votes
FROM s ORDER BY avgRating DESC, votes DESC, tconst LIMIT {limit}
"""


TOP_RATED_MOVIES_SQL = _top_rated_sql(TOP_RATED_SIZE, 1)
TOP_RATED_MOVIES_MIN_VOTES_SQL = _top_rated_sql(TOP_RATED_MIN_VOTES_SIZE, MIN_VOTES)


def top_rated_per_genre(votes: DataFrame, basics: DataFrame, limit: int, min_votes: int) -> DataFrame:
    """Per genre, the ``limit`` best-rated films with at least ``min_votes`` votes."""
    totals = vote_totals(votes).where(F.col("votes") >= min_votes)
    films = basics.where(F.col("titleType") == "movie").select("tconst", "genres")
    scored = totals.join(films, "tconst").select(
        "tconst",
        mean_rating().alias("avgRating"),
        "votes",
        F.explode(genre_names("genres")).alias("genre"),
    )
    order = [F.col("avgRating").desc(), F.col("votes").desc(), F.col("tconst").asc()]
    ranked = top_n_per_group(scored, ["genre"], order, limit)
    return ranked.select("genre", "rank", "tconst", "avgRating", "votes")


def top_rated_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-rated films per genre among films with at least 100 votes."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "genres"])
    return top_rated_per_genre(_load_votes(spark, folder, ["tconst", "rating"]), basics, GENRE_TOP_SIZE, MIN_VOTES)


TOP_RATED_MOVIES_PER_GENRE_SQL = _VOTES_SQL + """,
     s AS (SELECT v.tconst, avg(rating) AS avgRating, CAST(count(*) AS BIGINT) AS votes
           FROM v JOIN b ON v.tconst = b.tconst WHERE b.titleType = 'movie'
           GROUP BY v.tconst HAVING count(*) >= 100),
     g AS (SELECT s.*, unnest(list_distinct(string_split(b.genres, ','))) AS genre
           FROM s JOIN b ON s.tconst = b.tconst WHERE b.genres IS NOT NULL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre
                 ORDER BY avgRating DESC, votes DESC, tconst) AS INT) AS rank FROM g)
SELECT genre, rank, tconst, avgRating, votes FROM r WHERE rank <= 5
"""

# ------------------------------------------------------------- per-title facts


def rating_summary(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Vote count, mean, range and first and last vote of every rated catalogue title."""
    keys = basics.select("tconst").where(F.col("tconst").isNotNull())
    totals = vote_totals(votes)
    return totals.join(keys, totals["tconst"] == keys["tconst"], "left_semi").select(
        "tconst",
        "votes",
        mean_rating().alias("avgRating"),
        "minRating",
        "maxRating",
        "firstVote",
        "lastVote",
    )


def rating_summary_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Vote count, mean, spread and first and last vote time per rated title."""
    return rating_summary(_load_votes(spark, folder), read_basics(spark, folder))


RATING_SUMMARY_BY_TITLE_SQL = _VOTES_SQL + """
SELECT tconst, CAST(count(*) AS BIGINT) AS votes, avg(rating) AS avgRating, min(rating) AS minRating,
       max(rating) AS maxRating, min(ts) AS firstVote, max(ts) AS lastVote
FROM v WHERE tconst IN (SELECT tconst FROM title_basics) GROUP BY tconst
"""


def unknown_keys(events: DataFrame, basics: DataFrame) -> DataFrame:
    """Events (each event id once, valid or not) whose key matches no title,
    grouped by the key as delivered; a NULL key is a group."""
    once = events.select("eventId", "tconst", "ts").distinct()
    per_key = once.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("firstTs"), F.max("ts").alias("lastTs")
    )
    keys = basics.select("tconst").where(F.col("tconst").isNotNull())
    return per_key.join(keys, per_key["tconst"] == keys["tconst"], "left_anti")


def unknown_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating events whose title key matches no catalogue title."""
    return unknown_keys(read_rating_events(spark, folder), read_basics(spark, folder))


UNKNOWN_TITLE_RATINGS_SQL = """
WITH e AS (SELECT DISTINCT * FROM rating_events)
SELECT tconst, CAST(count(*) AS BIGINT) AS events, min(ts) AS firstTs, max(ts) AS lastTs
FROM e WHERE tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
GROUP BY tconst
"""

# ------------------------------------------------------------------ by time


def daily_votes(votes: DataFrame) -> DataFrame:
    """Per UTC date: votes, distinct keys as delivered, and mean rating."""
    return (
        votes.withColumn("day", utc_date("ts"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.countDistinct("tconst").alias("titles"),
            (F.sum("rating").cast("double") / F.count(F.lit(1))).alias("avgRating"),
        )
    )


def votes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily vote volume, rated titles and mean rating."""
    return daily_votes(_load_votes(spark, folder))


VOTES_PER_DAY_SQL = _VOTES_SQL + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS votes,
       CAST(count(DISTINCT tconst) AS BIGINT) AS titles, avg(rating) AS avgRating
FROM v GROUP BY 1
"""


def trending_per_day(votes: DataFrame, basics: DataFrame, limit: int = TRENDING_SIZE) -> DataFrame:
    """Per UTC date, the ``limit`` most-voted catalogue titles."""
    per_day = votes.withColumn("day", utc_date("ts")).groupBy("day", "tconst").agg(
        F.count(F.lit(1)).alias("votes")
    )
    titles = basics.select("tconst", "primaryTitle")
    known = per_day.join(titles, "tconst")
    ranked = top_n_per_group(known, ["day"], [F.col("votes").desc(), F.col("tconst").asc()], limit)
    return ranked.select("day", "rank", "tconst", "primaryTitle", "votes")


def trending_titles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-voted catalogue titles on each day."""
    basics = distinct_basics(read_basics(spark, folder), ["primaryTitle"])
    return trending_per_day(_load_votes(spark, folder, ["ts", "tconst"]), basics)


TRENDING_TITLES_DAILY_SQL = _VOTES_SQL + """,
     d AS (SELECT CAST(v.ts AT TIME ZONE 'UTC' AS DATE) AS day, v.tconst, b.primaryTitle,
                  CAST(count(*) AS BIGINT) AS votes
           FROM v JOIN b ON v.tconst = b.tconst GROUP BY 1, 2, 3),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY votes DESC, tconst) AS INT) AS rank
           FROM d)
SELECT day, rank, tconst, primaryTitle, votes FROM r WHERE rank <= 10
"""

# ----------------------------------------------------------- by title facts


def rating_histogram(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Votes per (title type, rating) and their share of the type's votes."""
    per_title = votes.groupBy("tconst", "rating").agg(F.count(F.lit(1)).alias("votes"))
    typed = per_title.join(basics.select("tconst", "titleType"), "tconst")
    per_type = typed.groupBy("titleType", "rating").agg(F.sum("votes").cast("bigint").alias("votes"))
    w = Window.partitionBy("titleType")
    return per_type.select(
        "titleType", "rating", "votes", (F.col("votes") / F.sum("votes").over(w)).alias("share")
    )


def rating_histogram_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of vote values per title type."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType"])
    return rating_histogram(_load_votes(spark, folder, ["tconst", "rating"]), basics)


RATING_HISTOGRAM_BY_TYPE_SQL = _VOTES_SQL + """,
     h AS (SELECT b.titleType, v.rating, count(*) AS votes FROM v JOIN b ON v.tconst = b.tconst GROUP BY 1, 2)
SELECT titleType, rating, CAST(votes AS BIGINT) AS votes,
       votes / sum(votes) OVER (PARTITION BY titleType) AS share
FROM h
"""


def film_ratings_per_year(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Per film release year: rated films, votes and the vote-weighted mean."""
    totals = vote_totals(votes).select("tconst", "votes", "ratingSum")
    films = basics.where(F.col("titleType") == "movie").select("tconst", "startYear")
    return (
        totals.join(films, "tconst")
        .groupBy("startYear")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.sum("votes").cast("bigint").alias("votes"),
            F.sum("ratingSum").cast("bigint").alias("ratingSum"),
        )
        .select("startYear", "films", "votes", mean_rating().alias("avgRating"))
    )


def mean_rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vote for films per release year."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "startYear"])
    return film_ratings_per_year(_load_votes(spark, folder, ["tconst", "rating"]), basics)


MEAN_RATING_BY_YEAR_SQL = _VOTES_SQL + """
SELECT b.startYear, CAST(count(DISTINCT v.tconst) AS BIGINT) AS films, CAST(count(*) AS BIGINT) AS votes,
       avg(v.rating) AS avgRating
FROM v JOIN b ON v.tconst = b.tconst WHERE b.titleType = 'movie' GROUP BY b.startYear
"""

# ------------------------------------------------------------- approximate


def approx_distinct_titles_per_day(votes: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per UTC date (relative standard error ``rsd``)."""
    return (
        votes.withColumn("day", utc_date("ts"))
        .groupBy("day")
        .agg(F.approx_count_distinct("tconst", rsd).cast("double").alias("approxTitles"))
    )


def approx_distinct_voted_titles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct titles voted on per day."""
    return approx_distinct_titles_per_day(_load_votes(spark, folder, ["ts", "tconst"]))


def runtime_percentiles_per_year(basics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of film runtime per release year
    (Greenwald-Khanna sketch; rank error at most n / accuracy)."""
    films = basics.where((F.col("titleType") == "movie") & F.col("runtimeMinutes").isNotNull())
    q = F.percentile_approx("runtimeMinutes", [0.5, 0.9], accuracy)
    return (
        films.groupBy("startYear")
        .agg(F.count(F.lit(1)).alias("films"), q.alias("q"))
        .select("startYear", "films", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_runtime_percentiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile film runtime per release year."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType", "startYear", "runtimeMinutes"])
    return runtime_percentiles_per_year(basics)


def rating_quantiles_per_type(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Median and 90th-percentile vote per title type.

    Votes take only the values 1 to 10, so the per-type histogram (at most ten
    rows per type) gives the quantiles exactly: the smallest rating whose
    cumulative count reaches ceil(q n). This is cheaper than a sketch and
    within any error bound.
    """
    hist = rating_histogram(votes, basics).select("titleType", "rating", "votes")
    w_cum = Window.partitionBy("titleType").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("titleType")
    cum = hist.withColumn("upTo", F.sum("votes").over(w_cum)).withColumn("n", F.sum("votes").over(w_all))

    def first_reaching(q: float) -> Column:
        return F.min(F.when(F.col("upTo") >= F.ceil(F.col("n") * F.lit(q)), F.col("rating")))

    return cum.groupBy("titleType").agg(
        F.max("n").cast("bigint").alias("votes"),
        first_reaching(0.5).cast("int").alias("p50"),
        first_reaching(0.9).cast("int").alias("p90"),
    )


def approx_rating_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile vote per title type."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType"])
    return rating_quantiles_per_type(_load_votes(spark, folder, ["tconst", "rating"]), basics)


def heavy_voted(votes: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Keys drawing at least ``share`` of all votes, with their number of votes.

    The votes are counted per key before the shuffle, so a hot key costs one row
    an input partition, and exact counts need no more passes than estimates.
    """
    counts = votes.where("tconst IS NOT NULL").groupBy("tconst").agg(F.count("*").cast("double").alias("approxVotes"))
    counts = counts.checkpoint()
    total = counts.agg(F.sum("approxVotes")).first()[0] or 0.0
    return counts.where(F.col("approxVotes") >= share * total)


def approx_heavy_voted_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that draw at least one percent of all votes, with approximate counts."""
    return heavy_voted(_load_votes(spark, folder, ["tconst"]))

# ---------------------------------------------------------------- coverage


def rating_coverage(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Per title type: catalogue titles, titles with at least one vote, their
    votes, and the share of titles that are rated."""
    per_title = votes.groupBy("tconst").agg(F.count(F.lit(1)).alias("n"))
    titles = basics.select("tconst", "titleType")
    joined = titles.join(per_title, "tconst", "left")
    return joined.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("n").alias("ratedTitles"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("votes"),
        (F.count("n") / F.count(F.lit(1))).alias("coverage"),
    )


def rating_coverage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each title type the vote stream covers."""
    basics = distinct_basics(read_basics(spark, folder), ["titleType"])
    return rating_coverage(_load_votes(spark, folder, ["tconst"]), basics)


RATING_COVERAGE_BY_TYPE_SQL = _VOTES_SQL + """,
     t AS (SELECT tconst, count(*) AS n FROM v GROUP BY tconst)
SELECT b.titleType, CAST(count(*) AS BIGINT) AS titles, CAST(count(t.n) AS BIGINT) AS ratedTitles,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS votes, count(t.n) / count(*) AS coverage
FROM b LEFT JOIN t ON b.tconst = t.tconst GROUP BY b.titleType
"""
