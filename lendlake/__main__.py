"""Command line for the lending jobs: ``python -m lendlake <command> ...`` or through spark-submit.

Commands:

  daily-summary INPUT_CSV OUTPUT [--infer-schema]
      Headed application CSV to the daily regional summary (Parquet, overwritten).
  flatten INPUT OUTPUT | flatten --kafka SERVERS TOPIC OUTPUT
      Loan messages from a JSON-lines file or a topic (read once) to the flat table.
  flatten-new SERVERS TOPIC OUTPUT
      Scheduled run: flatten only the topic's records past the offsets committed in OUTPUT.
  stream-flatten OUTPUT CHECKPOINT (--json-dir DIR | --kafka SERVERS TOPIC) [--once]
      Continuous flatten, appending to Parquet and resuming from the checkpoint.
  import-calls BATCH_CSV TABLE QUARANTINE
      Load a raw call CSV into the keyed calls table (created if absent).
  upsert-calls BATCH_CSV TABLE QUARANTINE
      Merge a raw call CSV into the keyed calls table.
  snapshot-calls TABLE TARGET
      Copy the calls table's current version to TARGET as Parquet.
  refresh TABLES_DIR CALLS_TABLE OUTPUT
      Merge the folder's call batch into the calls table, build the dashboard tables, and publish all in OUTPUT.
  publish INPUT SERVERS TOPIC
      Send a JSON-lines file to a topic, only if every line is one JSON object.
  report NAME TABLES_DIR OUTPUT
      Any report of ``lendlake.plans.from_tables`` over a folder of Parquet tables, written as Parquet.

Paths are any Hadoop-compatible location.  Outputs that equal or lie inside
an input are refused.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lendlake", description="Lending analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily-summary")
    d.add_argument("input_csv")
    d.add_argument("output")
    d.add_argument("--infer-schema", action="store_true")

    f = sub.add_parser("flatten")
    f.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    f.add_argument("paths", nargs="+", help="INPUT OUTPUT, or OUTPUT with --kafka")

    i = sub.add_parser("flatten-new")
    i.add_argument("servers")
    i.add_argument("topic")
    i.add_argument("output")

    s = sub.add_parser("stream-flatten")
    s.add_argument("output")
    s.add_argument("checkpoint")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--json-dir")
    src.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    s.add_argument("--once", action="store_true", help="process what is there, then stop")

    for name in ("import-calls", "upsert-calls"):
        c = sub.add_parser(name)
        c.add_argument("batch_csv")
        c.add_argument("table")
        c.add_argument("quarantine")

    n = sub.add_parser("snapshot-calls")
    n.add_argument("table")
    n.add_argument("target")

    t = sub.add_parser("refresh")
    t.add_argument("tables_dir", help="folder with call_batch, loan_applications and loan_topic")
    t.add_argument("table")
    t.add_argument("output")

    m = sub.add_parser("publish")
    m.add_argument("input", help="JSON-lines file, one message per line")
    m.add_argument("servers")
    m.add_argument("topic")

    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("tables_dir")
    r.add_argument("output")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        from lendlake.session import build_session
        spark = build_session("lendlake-" + args.command)

    from lendlake.plans import calls_table, incremental, jobs
    from lendlake.sinks.files import check_output_path, write_parquet
    from lendlake.sinks.kafka import publish

    if args.command == "daily-summary":
        jobs.run_daily_region_summary(spark, args.input_csv, args.output, infer_schema=args.infer_schema)
    elif args.command == "flatten":
        if args.kafka:
            if len(args.paths) != 1:
                raise SystemExit("flatten --kafka SERVERS TOPIC takes one OUTPUT")
            jobs.run_flatten_loan_messages(spark, args.paths[0], kafka_servers=args.kafka[0], topic=args.kafka[1])
        else:
            if len(args.paths) != 2:
                raise SystemExit("flatten takes INPUT OUTPUT")
            jobs.run_flatten_loan_messages(spark, args.paths[1], input_path=args.paths[0])
    elif args.command == "flatten-new":
        incremental.run_incremental_flatten_from_topic(spark, args.servers, args.topic, args.output)
    elif args.command == "stream-flatten":
        from lendlake.streaming import jobs as stream_jobs
        if args.kafka:
            from lendlake.sources.kafka import read_kafka_stream
            source = read_kafka_stream(spark, args.kafka[0], args.kafka[1])
        else:
            check_output_path(args.output, [args.json_dir])
            source = stream_jobs.json_lines_stream(spark, args.json_dir)
        query = stream_jobs.start_flatten_to_parquet(source, args.output, args.checkpoint, available_now=args.once)
        query.awaitTermination()
    elif args.command in ("import-calls", "upsert-calls"):
        check_output_path(args.table, [args.batch_csv])
        if args.command == "import-calls":
            calls_table.import_call_csv(spark, args.batch_csv, args.table, args.quarantine)
        else:
            from lendlake.schemas import CALL_COLUMNS
            from lendlake.sources.files import read_csv_text
            batch = read_csv_text(spark, args.batch_csv, CALL_COLUMNS)
            calls_table.upsert_call_batch(spark, batch, args.table, args.quarantine)
    elif args.command == "snapshot-calls":
        check_output_path(args.target, [args.table])
        calls_table.snapshot_calls_table(spark, calls_table.read_calls_table(spark, args.table), args.target)
    elif args.command == "refresh":
        from lendlake.plans.refresh import run_refresh
        from lendlake.sources.tables import read_applications, read_call_batch, read_topic
        check_output_path(args.output, [args.tables_dir, args.table])
        check_output_path(args.table, [args.tables_dir])
        run_refresh(spark, *[read(spark, args.tables_dir) for read in (read_call_batch, read_applications, read_topic)],
                    args.table, args.output)
    elif args.command == "publish":
        bad = jobs.publish_messages_file(spark, args.input, lambda df: publish(df, args.servers, args.topic))
        if n_bad := bad.count():
            print(f"nothing sent: {n_bad} lines are not one JSON object")
            return 1
    elif args.command == "report":
        from lendlake.plans import from_tables
        report = getattr(from_tables, args.name, None)
        if (report is None or args.name.startswith("_") or not callable(report)
                or getattr(report, "__module__", "") != from_tables.__name__):
            raise SystemExit(f"unknown report {args.name!r}")
        check_output_path(args.output, [args.tables_dir])
        write_parquet(report(spark, args.tables_dir), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
