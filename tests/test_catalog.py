import pytest

from cinelake.plans import catalog
from conftest import sf_dir
from oracle import assert_same_rows

FOLDERS = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("sf", FOLDERS)
def test_join_titles_matches_sql(spark, sf):
    assert_same_rows(catalog.join_titles(spark, sf_dir(sf)), catalog.JOIN_TITLES_SQL, sf_dir(sf))


@pytest.mark.parametrize("sf", FOLDERS + ["odd"])
def test_avg_runtime_by_year_matches_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same_rows(catalog.avg_runtime_by_year(spark, folder), catalog.AVG_RUNTIME_BY_YEAR_SQL, folder)


@pytest.mark.parametrize("sf", FOLDERS + ["odd"])
def test_runtime_totals_by_year_matches_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same_rows(catalog.runtime_totals_by_year(spark, folder), catalog.RUNTIME_TOTALS_BY_YEAR_SQL, folder)


def test_join_titles_schema(spark):
    df = catalog.join_titles(spark, sf_dir("sf0.001"))
    assert df.columns[:8] == ["titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"]
    assert len(df.columns) == 16
