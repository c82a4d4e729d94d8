"""Command line: ``spark-submit -m paysift.cli <command> ...`` or ``python -m paysift.cli``.

Commands:

* ``max-salary INPUT TMP OUTPUT [--sep S]``: the salary query over an
  EmployeeSalary Parquet table, writing ``MaxSalary<S><value>`` to OUTPUT and
  the per-employee table under TMP (reused when complete).
* ``load-salary SOURCE OUTPUT REJECTED [--quarantine] [--avro-schema FILE]``:
  load salary CSV export files (a file or folder of text files) into Snappy
  Parquet, strictly per file or, with ``--quarantine``, per line; the record
  schema defaults to EmployeeSalary or is read from an Avro schema document.
* ``load-profiles SOURCE SCHEMA_COLUMNS OUTPUT QUARANTINE``: load staff-profile
  export files under the declared staff_profile schema.
* ``stream-salary LANDING OUTPUT REJECTED CHECKPOINT``: keep loading salary
  export files as they land (runs until stopped).
* ``stream-profiles LANDING SCHEMA_COLUMNS OUTPUT QUARANTINE CHECKPOINT``: keep
  loading staff-profile export files as they land.
* ``stream-max-salary SOURCE OUTPUT CHECKPOINT``: keep the salary query's value
  current over EmployeeSalary Parquet files landing in SOURCE.

Streaming commands take ``--once`` to process what has landed and stop.

Jobs that stage intermediate tables need ``spark.checkpoint.dir`` on a shared
file system (pass ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import sys

from paysift.plans import loader, profiles, runs
from paysift.schemas import EMPLOYEE_SALARY, declared_schema, schema_from_avro
from paysift.sources import fs
from paysift.session import build_session
from paysift.sources.lines import numbered, text_scan
from paysift.streaming import loader as stream_loader
from paysift.streaming import salary as stream_salary


def _trigger(args) -> dict | None:
    return {"availableNow": True} if args.once else None


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paysift")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("max-salary")
    p.add_argument("input")
    p.add_argument("tmp")
    p.add_argument("output")
    p.add_argument("--sep", default="\t")

    p = sub.add_parser("load-salary")
    p.add_argument("source")
    p.add_argument("output")
    p.add_argument("rejected")
    p.add_argument("--quarantine", action="store_true")
    p.add_argument("--avro-schema", default=None)

    p = sub.add_parser("load-profiles")
    p.add_argument("source")
    p.add_argument("schema_columns")
    p.add_argument("output")
    p.add_argument("quarantine")

    p = sub.add_parser("stream-salary")
    p.add_argument("landing")
    p.add_argument("output")
    p.add_argument("rejected")
    p.add_argument("checkpoint")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--once", action="store_true")

    p = sub.add_parser("stream-profiles")
    p.add_argument("landing")
    p.add_argument("schema_columns")
    p.add_argument("output")
    p.add_argument("quarantine")
    p.add_argument("checkpoint")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--once", action="store_true")

    p = sub.add_parser("stream-max-salary")
    p.add_argument("source")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--once", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "max-salary":
        result = runs.run_max_salary(spark, args.input, args.tmp, args.output, args.sep)
        for row in result.collect():
            print(f"{row['label']}{args.sep}{row['max_salary']}")
    elif args.command == "load-salary":
        schema = EMPLOYEE_SALARY
        if args.avro_schema:
            document = fs.read_small_text(spark, args.avro_schema)
            if document is None:
                raise FileNotFoundError(args.avro_schema)
            schema = schema_from_avro(document)
        if args.quarantine:
            with numbered(text_scan(spark, args.source)) as lines:
                loader.csv_to_parquet_quarantine(spark, lines, args.output, args.rejected, schema)
        else:
            result = loader.csv_files_to_parquet(spark, args.source, args.output, args.rejected, schema)
            n = result.rejected.count()
            if n:
                print(f"{n} rejected file(s); report with first bad line and reason: {args.rejected}", file=sys.stderr)
    elif args.command == "load-profiles":
        schema = declared_schema(spark.read.parquet(args.schema_columns), "staff_profile")
        with numbered(text_scan(spark, args.source)) as lines:
            profiles.load_staff_profiles(spark, lines, schema, args.output, args.quarantine)
    elif args.command == "stream-salary":
        query = stream_loader.start_salary_loader(
            spark, args.landing, args.output, args.rejected, args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger, trigger=_trigger(args),
        )
        _wait(query)
    elif args.command == "stream-profiles":
        schema = declared_schema(spark.read.parquet(args.schema_columns), "staff_profile")
        query = stream_loader.start_profile_loader(
            spark, args.landing, args.output, args.quarantine, args.checkpoint, schema=schema,
            max_files_per_trigger=args.max_files_per_trigger, trigger=_trigger(args),
        )
        _wait(query)
    elif args.command == "stream-max-salary":
        records = stream_salary.salary_record_stream(spark, args.source, args.max_files_per_trigger)
        query = stream_salary.start_max_salary(spark, records, args.output, args.checkpoint, trigger=_trigger(args))
        _wait(query)
        for row in stream_salary.current_max_salary(spark, args.output).collect():
            print(f"{row['label']}\t{row['max_salary']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
