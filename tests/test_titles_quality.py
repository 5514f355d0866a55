import pytest

from cinelake.plans import quality, titles
from conftest import sf_dir
from oracle import assert_same_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("longest_films", titles.longest_films, titles.LONGEST_FILMS_SQL),
    ("avg_runtime_by_year_per_title", titles.avg_runtime_by_year_per_title, titles.AVG_RUNTIME_BY_YEAR_PER_TITLE_SQL),
    ("runtime_stats_by_type", titles.runtime_stats_by_type, titles.RUNTIME_STATS_BY_TYPE_SQL),
    ("titles_per_year_and_type", titles.titles_per_year_and_type, titles.TITLES_PER_YEAR_AND_TYPE_SQL),
    ("titles_per_genre", titles.titles_per_genre, titles.TITLES_PER_GENRE_SQL),
    ("primary_original_mismatch", titles.primary_original_mismatch, titles.PRIMARY_ORIGINAL_MISMATCH_SQL),
    ("most_localised_titles", titles.most_localised_titles, titles.MOST_LOCALISED_TITLES_SQL),
    ("regional_titles_per_region", titles.regional_titles_per_region, titles.REGIONAL_TITLES_PER_REGION_SQL),
    ("region_language_pairs", titles.region_language_pairs, titles.REGION_LANGUAGE_PAIRS_SQL),
    ("catalog_row_counts", quality.catalog_row_counts, quality.CATALOG_ROW_COUNTS_SQL),
    ("akas_without_basics", quality.akas_without_basics, quality.AKAS_WITHOUT_BASICS_SQL),
    ("basics_without_akas", quality.basics_without_akas, quality.BASICS_WITHOUT_AKAS_SQL),
    ("films_missing_original_row", quality.films_missing_original_row, quality.FILMS_MISSING_ORIGINAL_ROW_SQL),
    ("titles_with_several_originals", quality.titles_with_several_originals, quality.TITLES_WITH_SEVERAL_ORIGINALS_SQL),
    ("ordering_gaps", quality.ordering_gaps, quality.ORDERING_GAPS_SQL),
    ("duplicate_rows_report", quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    ("null_profile", quality.null_profile, quality.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, fn, sql):
    folder = sf_dir(sf)
    assert_same_rows(fn(spark, folder), sql, folder)
