import math

import pytest

from cinelake.plans import ratings
from conftest import sf_dir
from oracle import assert_same_rows, duckdb_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("top_rated_movies", ratings.top_rated_movies, ratings.TOP_RATED_MOVIES_SQL),
    ("top_rated_movies_min_votes", ratings.top_rated_movies_min_votes, ratings.TOP_RATED_MOVIES_MIN_VOTES_SQL),
    ("top_rated_movies_per_genre", ratings.top_rated_movies_per_genre, ratings.TOP_RATED_MOVIES_PER_GENRE_SQL),
    ("rating_summary_by_title", ratings.rating_summary_by_title, ratings.RATING_SUMMARY_BY_TITLE_SQL),
    ("unknown_title_ratings", ratings.unknown_title_ratings, ratings.UNKNOWN_TITLE_RATINGS_SQL),
    ("votes_per_day", ratings.votes_per_day, ratings.VOTES_PER_DAY_SQL),
    ("trending_titles_daily", ratings.trending_titles_daily, ratings.TRENDING_TITLES_DAILY_SQL),
    ("rating_histogram_by_type", ratings.rating_histogram_by_type, ratings.RATING_HISTOGRAM_BY_TYPE_SQL),
    ("mean_rating_by_year", ratings.mean_rating_by_year, ratings.MEAN_RATING_BY_YEAR_SQL),
    ("rating_coverage_by_type", ratings.rating_coverage_by_type, ratings.RATING_COVERAGE_BY_TYPE_SQL),
]


@pytest.mark.parametrize("sf", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, fn, sql):
    folder = sf_dir(sf)
    assert_same_rows(fn(spark, folder), sql, folder)


EXACT_DISTINCT_PER_DAY = ratings._VOTES_SQL + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT tconst) FROM v GROUP BY 1
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, sf):
    folder = sf_dir(sf)
    exact = dict(duckdb_rows(EXACT_DISTINCT_PER_DAY, folder))
    got = {r["day"]: r["approxTitles"] for r in ratings.approx_distinct_voted_titles_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _position_ok(values_sorted, reported, q):
    n = len(values_sorted)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values_sorted) if v == reported]
    return positions and min(abs(p - target) for p in positions) <= tol


RUNTIMES_SQL = """
SELECT startYear, runtimeMinutes FROM (SELECT DISTINCT * FROM title_basics)
WHERE titleType = 'movie' AND runtimeMinutes IS NOT NULL
"""

RATINGS_BY_TYPE_SQL = ratings._VOTES_SQL + """
SELECT b.titleType, v.rating FROM v JOIN b ON v.tconst = b.tconst
"""


def _groups(rows):
    out = {}
    for k, v in rows:
        out.setdefault(k, []).append(v)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_runtime_percentiles_within_rank_error(spark, sf):
    folder = sf_dir(sf)
    groups = _groups(duckdb_rows(RUNTIMES_SQL, folder))
    got = ratings.approx_runtime_percentiles_by_year(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r["startYear"]]
        assert r["films"] == len(values)
        assert _position_ok(values, r["p50"], 0.5)
        assert _position_ok(values, r["p90"], 0.9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rating_quantiles_within_rank_error(spark, sf):
    folder = sf_dir(sf)
    groups = _groups(duckdb_rows(RATINGS_BY_TYPE_SQL, folder))
    got = ratings.approx_rating_quantiles_by_type(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r["titleType"]]
        assert r["votes"] == len(values)
        assert _position_ok(values, r["p50"], 0.5)
        assert _position_ok(values, r["p90"], 0.9)


KEY_COUNTS_SQL = ratings._VOTES_SQL + "SELECT tconst, count(*) FROM v GROUP BY tconst"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_hitters_meet_bounds(spark, sf):
    folder = sf_dir(sf)
    counts = dict(duckdb_rows(KEY_COUNTS_SQL, folder))
    total = sum(counts.values())
    got = {r["tconst"]: r["approxVotes"] for r in ratings.approx_heavy_voted_titles(spark, folder).collect()}
    for key, c in counts.items():
        if c >= 0.01 * total:
            assert key in got
        if c < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * total


def test_heavy_hitters_on_many_partitions(spark):
    # Made-up keys for the test: one key holds a third of the items, the rest form a long tail.
    rows = [("hot",)] * 3000 + [(f"k{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "tconst string").repartition(16)
    got = {r["tconst"]: r["approxVotes"] for r in ratings.heavy_voted(df, 0.3).collect()}
    assert got == {"hot": 3000.0}
