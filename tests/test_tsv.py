import os

import pytest

from cinelake.sources import tsv

# Made-up dump files for the test, with the edge cases a loader meets: text in
# `types`, an unclosed quote, NULL tokens, a short and a long line, a word and a
# decimal in integer columns.
AKAS_TEXT = (
    "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle\n"
    "t1\t1\tDawn\tUS\ten\tworking\t\\N\t0\n"
    "t1\t2\tAlba\t\\N\t\\N\toriginal\t\\N\t1\n"
    "t3\t2\t\"Sky\tUS\ten\t\\N\t\\N\t0\n"
    "t3\tthree\tCiel\tFR\tfr\t\\N\t\\N\t\\N\n"
    "t4\t1\tDuna\n"
    "t5\t+7\tEco\tES\tes\t\\N\t\\N\t0\textra\n"
    "t6\t1\t\tDE\tde\t\\N\t\\N\t1.5"
)

BASICS_TEXT = (
    "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\r\n"
    "t1\tmovie\tAlba\tAlba\t0\t2001\t\\N\t90\tDrama,Comedy\r\n"
    "t2\tmovie\tBrume\tBrume\t0\t\\N\t\\N\t2147483648\t\\N\r\n"
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return folder


def test_typed_akas_rules(spark, scratch):
    path = _write(os.path.join(scratch, "akas"), "a.tsv", AKAS_TEXT)
    rows = {(r.titleId, r.title): r for r in tsv.read_akas_tsv(spark, path).collect()}
    assert len(rows) == 7
    assert rows[("t1", "Dawn")].types == "working"
    assert rows[("t1", "Alba")].region is None and rows[("t1", "Alba")].isOriginalTitle == 1
    sky = rows[("t3", '"Sky')]
    assert (sky.region, sky.language, sky.isOriginalTitle) == ("US", "en", 0)
    assert rows[("t3", "Ciel")].ordering is None
    short = rows[("t4", "Duna")]
    assert short.region is None and short.isOriginalTitle is None
    assert rows[("t5", "Eco")].ordering == 7 and rows[("t5", "Eco")].isOriginalTitle == 0
    assert rows[("t6", None)].isOriginalTitle is None


def test_typed_basics_with_carriage_returns(spark, scratch):
    path = _write(os.path.join(scratch, "basics"), "b.tsv", BASICS_TEXT)
    rows = {r.tconst: r for r in tsv.read_basics_tsv(spark, path).collect()}
    assert rows["t1"].genres == "Drama,Comedy" and rows["t1"].runtimeMinutes == 90
    assert rows["t2"].runtimeMinutes is None and rows["t2"].startYear is None


def test_reordered_header_is_refused(spark, scratch):
    swapped = AKAS_TEXT.replace("region\tlanguage", "language\tregion", 1)
    path = _write(os.path.join(scratch, "swapped"), "a.tsv", swapped)
    with pytest.raises(Exception):
        tsv.read_akas_tsv(spark, path).collect()


def test_inferred_types(spark, scratch):
    path = _write(os.path.join(scratch, "inferred"), "b.tsv", BASICS_TEXT)
    df = tsv.read_tsv_inferred(spark, path)
    types = dict(df.dtypes)
    assert types["isAdult"] == "int" and types["tconst"] == "string"
    assert df.count() == 2
