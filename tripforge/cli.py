"""Command line for the jobs, for ``spark-submit tripforge/cli.py <job> ...``.

Jobs: ``monthly-run`` (ingest, clean, gold, load), ``clean`` (bronze to
silver), ``clean-changed`` (only new and changed files), ``retry`` (files that failed
before), ``correct`` (corrected files up to the star tables), ``gold`` (silver files to gold CSV) and ``load`` (a lake's gold
export into the star tables). Each prints one line per result row.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tripforge.jobs.changes import clean_changed_files, retry_dead_letters
from tripforge.jobs.cleaning import bronze_to_silver
from tripforge.jobs.corrections import apply_corrections
from tripforge.jobs.gold import SCOPES, silver_lake_to_gold
from tripforge.jobs.monthly import monthly_run
from tripforge.jobs.warehouse import load_warehouse
from tripforge.operators.files import PUBLISHER_ROOT
from tripforge.sources.lake import read_text_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripforge", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    run = sub.add_parser("monthly-run", help="ingest, clean, gold and load in order")
    run.add_argument("--lake", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--work", required=True)
    run.add_argument("--year", type=int, default=2024)
    run.add_argument("--months", default="1-8", help="e.g. 1-8 or 1,2,5")
    run.add_argument("--publisher-root", default=PUBLISHER_ROOT)
    run.add_argument("--fetch-root", default=None)
    run.add_argument("--batch", default=None)
    clean = sub.add_parser("clean", help="clean one year's bronze month files into silver")
    clean.add_argument("--lake", required=True)
    clean.add_argument("--work", required=True)
    clean.add_argument("--year", type=int, default=2024)
    for name, text in (("clean-changed", "clean only files that are new or were written again"),
                       ("retry", "clean the files that failed before and are still open")):
        changed = sub.add_parser(name, help=text)
        changed.add_argument("--lake", required=True)
        changed.add_argument("--work", required=True, help="a new folder")
        changed.add_argument("--year", type=int, default=2024)
    correct = sub.add_parser("correct", help="take in corrected files and compare the monthly figures")
    correct.add_argument("--lake", required=True)
    correct.add_argument("--warehouse", required=True)
    correct.add_argument("--corrections", required=True, help="root of the corrected files, under their bronze keys")
    correct.add_argument("--work", required=True, help="a new folder")
    correct.add_argument("--year", type=int, default=2024)
    gold = sub.add_parser("gold", help="build the gold CSV folders from the lake's silver files")
    gold.add_argument("--lake", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--work", required=True)
    gold.add_argument("--scope", choices=SCOPES, default="all")
    load = sub.add_parser("load", help="load the lake's gold export batches into the star tables")
    load.add_argument("--lake", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--work", required=True)
    load.add_argument("--mode", choices=("replace", "append"), default="replace")
    return p


def _months(text: str) -> list[int]:
    if "-" in text:
        lo, hi = text.split("-", 1)
        return list(range(int(lo), int(hi) + 1))
    return [int(m) for m in text.split(",") if m]


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripforge-{args.job}").getOrCreate()
    dead = f"{args.lake.rstrip('/')}/_dead_letters"
    record = f"{args.lake.rstrip('/')}/_cleaned_files"
    if args.job == "monthly-run":
        out = monthly_run(spark, args.lake, args.warehouse, args.work, args.year,
                          _months(args.months), args.publisher_root, args.fetch_root, args.batch)
        rows = [r.asDict() for r in out.collect()]
    elif args.job == "clean":
        run = bronze_to_silver(spark, args.lake, args.work, args.year, dead_letter_path=dead)
        rows = [{"files": run.files, "bad_files": run.bad_files, "rows_written": run.rows_written}]
    elif args.job == "clean-changed":
        rows = [r.asDict() for r in clean_changed_files(
            spark, args.lake, args.work, record, args.year, dead).select("path", "status").collect()]
    elif args.job == "retry":
        rows = [r.asDict() for r in retry_dead_letters(
            spark, args.lake, args.work, record, dead, args.year).select("path", "status").collect()]
    elif args.job == "correct":
        rows = [r.asDict() for r in apply_corrections(
            spark, args.corrections, args.lake, args.warehouse, args.work, record, args.year, dead).collect()]
    elif args.job == "gold":
        out = silver_lake_to_gold(spark, args.lake, args.gold, args.work, args.scope, dead)
        rows = [r.asDict() for r in out.collect()]
    else:
        lines = read_text_lines(spark, args.lake, "gold")
        out = load_warehouse(spark, lines, args.warehouse, args.work, args.mode)
        rows = [r.asDict() for r in out.where("batch IS NOT NULL").collect()]
        if not rows:
            print(f"no export found under {args.lake.rstrip('/')}/gold/batch=<id>/", file=sys.stderr)
            return 1
    for row in rows:
        print(json.dumps(row, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
