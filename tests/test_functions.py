import datetime

from pyspark.sql import functions as F

from cinelake.functions.columns import genre_names, is_bad_int, missing_as_null, strict_int, strip_line_ends, utc_date


def test_utc_date_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1,)], "x int").select(
            F.lit(datetime.datetime(2026, 1, 2, 1, 30, tzinfo=datetime.timezone.utc)).alias("ts")
        )
        row = df.select(utc_date("ts").alias("d"), F.to_date("ts").alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == datetime.date(2026, 1, 2)
    assert row.local == datetime.date(2026, 1, 1)


def test_integer_and_null_rules(spark):
    values = ["7", "+7", "-007", "2147483647", "2147483648", "-2147483649", " 7", "7 ", "1.5", "1e3", "", "\\N", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", strict_int(missing_as_null("v")).alias("i"), is_bad_int("v").alias("bad")
    ).collect()
    got = {r.v: (r.i, r.bad) for r in rows}
    assert got["7"] == (7, False) and got["+7"] == (7, False) and got["-007"] == (-7, False)
    assert got["2147483647"] == (2147483647, False)
    for v in ["2147483648", "-2147483649", " 7", "7 ", "1.5", "1e3"]:
        assert got[v] == (None, True), v
    assert got[""] == (None, False) and got["\\N"] == (None, False)
    assert got[None][0] is None and not got[None][1]


def test_line_ends_and_genres(spark):
    row = spark.createDataFrame([("\ufeffa\tb\r", "Drama,Drama,Comedy,")], "line string, g string").select(
        strip_line_ends("line").alias("clean"), genre_names("g").alias("genres")
    ).first()
    assert row.clean == "a\tb"
    assert row.genres == ["Drama", "Comedy", ""]
