"""Command-line entry for scheduled runs, e.g.

    spark-submit --py-files cinelake.zip cinelake/__main__.py daily \\
        --dump-lines s3a://bucket/raw/dump_lines --lake s3a://bucket/lake/titles \\
        --jdbc-url jdbc:postgresql://db/films --table titles --jdbc-property user=etl \\
        --export s3a://bucket/exports --run-date 2026-04-01

``full-load`` reloads and publishes the catalogue; ``daily`` also exports the
retitled-films report for the run date. ``--dump-files`` starts from the dump
files themselves instead of a Parquet table of their lines, and needs
``spark.checkpoint.dir``. Credentials go in ``--jdbc-property`` pairs or the
JDBC URL, never in code.
"""

from __future__ import annotations

import argparse
import datetime
import sys

from pyspark.sql import SparkSession

from cinelake import jobs
from cinelake.sinks.jdbc import JdbcTarget
from cinelake.sources.dump_files import read_dump_files, rejected_files


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cinelake")
    p.add_argument("command", choices=["full-load", "daily"])
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--dump-files", help="folder of the dump files themselves")
    source.add_argument("--dump-lines", help="Parquet folder of dump lines (file, lineNo, line)")
    p.add_argument("--lake", required=True, help="lake folder the catalogue replaces")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--jdbc-property", action="append", default=[], help="key=value, repeatable")
    p.add_argument("--max-connections", type=int, default=None)
    p.add_argument("--partition-by", action="append", default=None, help="lake partition column, repeatable")
    p.add_argument("--export", help="root folder of the dated CSV exports (daily)")
    p.add_argument("--run-date", help="yyyy-MM-dd (daily; default today, UTC)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    properties = dict(kv.split("=", 1) for kv in args.jdbc_property)
    target = JdbcTarget(args.jdbc_url, args.table, properties, args.max_connections)
    spark = SparkSession.builder.appName(f"cinelake-{args.command}").getOrCreate()
    if args.dump_files:
        lines = read_dump_files(spark, args.dump_files)
        for rejected in rejected_files(lines).toLocalIterator():
            print(f"not loaded, its header does not match: {rejected.file}", file=sys.stderr)
    else:
        lines = spark.read.parquet(args.dump_lines).select("file", "lineNo", "line")
    if args.command == "full-load":
        jobs.full_load(spark, lines, args.lake, target, args.partition_by)
        return 0
    if not args.export:
        raise SystemExit("daily needs --export")
    day = args.run_date or datetime.datetime.now(datetime.timezone.utc).date().isoformat()
    jobs.daily_catalog_refresh(spark, lines, args.lake, target, args.export, day, args.partition_by)
    return 0


if __name__ == "__main__":
    sys.exit(main())
