"""Films linked without keys, and titles that trend together."""

import random

import pytest
from conftest import sf_dir
from oracle import assert_same_rows

from cinelake.plans import trends


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_titles_trending_together(spark, sf):
    assert_same_rows(trends.titles_trending_together(spark, sf_dir(sf)), trends.TITLES_TRENDING_TOGETHER_SQL, sf_dir(sf))
