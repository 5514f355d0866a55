"""Deliveries one after the other, dump files, vote intake and per-title tables, on rows written out by hand."""

import os
import uuid
from datetime import datetime

import pytest
from conftest import sf_dir
from oracle import assert_same_rows
from cinelake.plans import intake, overview
from cinelake.schemas import AKAS, AKAS_COLUMNS, BASICS, BASICS_COLUMNS

BASICS_HEADER = "\t".join(BASICS_COLUMNS)
AKAS_HEADER = "\t".join(AKAS_COLUMNS)


def basics_line(key, title="A", year="2000"):
    return f"{key}\tmovie\t{title}\t{title}\t0\t{year}\t\\N\t90\tDrama"


def lines_of(spark, **files):
    rows = [(f"{name}-1.tsv", i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file string, lineNo long, line string")


def test_names_lead_to_titles(spark):
    basics = spark.createDataFrame(
        [("tt1", "movie", "Straße  X", "café", 0, 1, None, 1, None), ("tt2", "movie", None, " STRASSE x ", 0, 1, None, 1, None)], BASICS
    )
    akas = spark.createDataFrame(
        [("tt2", 1, "CAFÉ", None, None, None, None, 0), ("tt9", 1, "lost", None, None, None, None, 0), ("tt1", 1, " ", None, None, None, None, 0)], AKAS
    )
    assert set(map(tuple, overview.name_index(basics, akas).collect())) == {
        ("strasse x", "tt1", True, 2),
        ("strasse x", "tt2", False, 2),
        ("café", "tt1", False, 2),
        ("café", "tt2", False, 2),
    }


def test_badly_written_keys_are_repaired(spark, scratch):
    now = datetime(2024, 1, 1)
    votes = spark.createDataFrame(
        [(i, now, key, 5) for i, key in enumerate(["tt1", " TT1 ", "1", "tt\t1", "2", "tt1"])], "eventId long, ts timestamp, tconst string, rating int"
    )
    basics = spark.createDataFrame([("tt1",), ("tt1",)], "tconst string")
    repaired = intake.repair_votes(spark, votes, basics, scratch)
    assert {(r.eventId, r.repairedTconst) for r in repaired.collect()} == {(1, "tt1"), (2, "tt1"), (3, None), (4, None)}
    assert {(r.eventId, r.tconst) for r in spark.read.parquet(f"{scratch}/clean").collect()} == {(i, "tt1") for i in (0, 1, 2, 5)}
    assert {(r.eventId, r.tconst) for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {(3, "tt\t1"), (4, "2")}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (overview.title_overview_publish, overview.TITLE_OVERVIEW_SQL),
        (intake.rating_events_late_report, intake.RATING_EVENTS_LATE_REPORT_SQL),
        (intake.rating_key_repair, intake.RATING_KEY_REPAIR_SQL),
    ],
)
def test_same_rows_as_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, sf_dir(folder)), sql, sf_dir(folder))
