"""Hand-written catalogue rows that pin down each semantic choice.

All titles, keys and votes here are made up for the test.
"""

import os

import pytest

from cinelake.plans.catalog import catalogue, truncated_mean_runtime_per_year
from cinelake.sources.tsv import read_akas_tsv, read_basics_tsv

N = "\\N"
BASICS = [
    # tconst, titleType, originalTitle, startYear, runtimeMinutes
    ("t1", "movie", "Alba", "2001", "90"),
    ("t2", "movie", "Brume", "2001", "95"),
    ("t3", "movie", "Cielo", N, "95"),
    ("t4", "movie", "Duna", "2002", N),
    ("t5", "tvSeries", "Eco", "2001", "300"),
    ("t6", "movie", "Faro", "2002", "120"),
    ("t7", "movie", "Gelo", "2003", "80"),
]
AKAS = [
    # titleId, ordering, title, region, language, types, isOriginalTitle
    ("t1", "1", "Dawn", "US", "en", "working", "0"),
    ("t1", "2", "Alba", N, N, "original", "1"),
    ("t1", "3", "Aube", "FR", "fr", N, "0"),
    ("t1", "4", "Alba", "ES", "es", N, "0"),
    ("t2", "1", "Brume", N, N, "original", "1"),
    ("t2", "2", "Brume", N, N, "original", "1"),
    ("t2", "3", "Mist", "GB", N, N, "0"),
    ("t3", "1", "Cielo", N, N, "original", "1"),
    ("t3", "2", '"Sky', "US", "en", N, "0"),
    ("t3", "3", "Ciel", "FR", "fr", N, N),
    ("t3", "4", N, "DE", "de", N, "0"),
    ("t4", "1", "Duna", N, N, "original", "1"),
    ("t4", "2", "Dune", "FR", "fr", N, "0"),
    ("t5", "1", "Eco", N, N, "original", "1"),
    ("t5", "2", "Echo", "US", "en", N, "0"),
    ("t6", "2", "Lighthouse", "US", "en", N, "0"),
    ("t9", "1", "Orphan", "US", "en", N, "0"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    basics_lines = ["tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"]
    basics_lines += [f"{t}\t{ty}\t{o}\t{o}\t0\t{y}\t{N}\t{r}\tDrama" for t, ty, o, y, r in BASICS]
    akas_lines = ["titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle"]
    akas_lines += [f"{i}\t{o}\t{t}\t{r}\t{lang}\t{ty}\t{N}\t{f}" for i, o, t, r, lang, ty, f in AKAS]
    for name, lines in [("basics", basics_lines), ("akas", akas_lines)]:
        os.makedirs(root / name)
        (root / name / "part.tsv").write_text("\n".join(lines), encoding="utf-8")
    akas = read_akas_tsv(spark, str(root / "akas"))
    basics = read_basics_tsv(spark, str(root / "basics"))
    return akas, basics, catalogue(akas, basics, basics_rows_are_copies=False)


def test_join_keeps_matched_rows_only(tables):
    akas, _, cat = tables
    assert akas.count() == 17
    assert cat.count() == 16
    row = cat.where("titleId = 't1' AND ordering = 1").first()
    assert row.types == "working"
    assert cat.where("titleId = 't1' AND ordering = 2").first().region is None


def test_truncated_yearly_mean(tables):
    _, _, cat = tables
    got = {r.startYear: r.avgRunTime for r in truncated_mean_runtime_per_year(cat).collect()}
    assert got == {2001: 92, None: 95}


VOTE_BATCHES = [
    [(1, "t1", 8), (2, "t2", 10)],
    [(3, "t5", 10), (4, "t9", 10)],
    [(5, "t1", 9), (6, "t2", 4), (2, "t2", 10)],
]
