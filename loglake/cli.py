"""Command-line entry points for the three layers, for ``spark-submit`` or ``python -m loglake``.

    batch-view   landed log files -> batch view (strict, or with a quarantine)
    speed-view   Kafka topic -> speed view, runs until stopped
    spool-view   spool folder -> speed view, runs until stopped
    serve        both views -> report table, refreshed every period, runs until stopped
    summary      landed files + speed view -> daily SMS MT summary table
    reports      the lake's tables -> every traffic, transaction and audit report as Parquet

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings (including
``spark.checkpoint.dir``) come from ``spark-submit`` or the cluster's defaults.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loglake.operators.counts import count_by_keys
from loglake.plans.batch import MalformedLogError, build_batch_view_quarantine, build_batch_view_strict
from loglake.plans.serving import publish_daily_summary
from loglake.plans.traffic import sms_mt_lines
from loglake.sources.files import read_landed_lines, stream_landed_lines
from loglake.sources.topic import subscribe_topic
from loglake.sources.views import read_view
from loglake.spec import REPORT, SMS_MT_PREDICATE, SUMMARY_INPUT, SUMMARY_KEYS
from loglake.streaming.serving_loop import start_report_refresh_loop
from loglake.streaming.speed import start_speed_view, start_spool_view

log = logging.getLogger("loglake")


LAYOUTS = {"report": REPORT, "summary": SUMMARY_INPUT}


def _trigger(seconds: float | None) -> dict | None:
    return {"processingTime": f"{seconds} seconds"} if seconds else None


def batch_view(spark: SparkSession, args: argparse.Namespace) -> int:
    lines = read_landed_lines(spark, args.input)
    if args.quarantine:
        build_batch_view_quarantine(spark, lines, args.view, args.quarantine)
        return 0
    try:
        build_batch_view_strict(spark, lines, args.view, show_preview=args.preview)
    except MalformedLogError as exc:
        log.error("batch view not replaced: %s", exc)
        return 2
    return 0


def speed_view(spark: SparkSession, args: argparse.Namespace) -> int:
    records = subscribe_topic(spark, args.bootstrap_servers, args.topics, args.starting_offsets)
    start_speed_view(records, args.view, args.checkpoint, _trigger(args.trigger_seconds),
                     LAYOUTS[args.layout]).awaitTermination()
    return 0


def spool_view(spark: SparkSession, args: argparse.Namespace) -> int:
    lines = stream_landed_lines(spark, args.spool, args.max_files_per_trigger)
    start_spool_view(lines, args.view, args.checkpoint, _trigger(args.trigger_seconds),
                     LAYOUTS[args.layout]).awaitTermination()
    return 0


def serve(spark: SparkSession, args: argparse.Namespace) -> int:
    query = start_report_refresh_loop(
        spark, args.batch_view, args.speed_view, args.table, args.checkpoint, args.location,
        period=f"{args.period_seconds} seconds",
    )
    query.awaitTermination()
    return 0


def summary(spark: SparkSession, args: argparse.Namespace) -> int:
    """Daily SMS MT counts over the landed files plus the speed view's summary input."""
    batch = count_by_keys(sms_mt_lines(read_landed_lines(spark, args.input), args.predicate))
    counts = batch
    if args.speed_summary_input:
        speed = read_view(spark, args.speed_summary_input, SUMMARY_INPUT).where(F.expr(args.predicate))
        counts = batch.unionByName(count_by_keys(speed, SUMMARY_KEYS))
    publish_daily_summary(spark, counts, args.table, args.location)
    return 0


def reports(spark: SparkSession, args: argparse.Namespace) -> int:
    """Every report over the lake's tables, each written to ``out/<name>``. The per-transaction
    reports share one stored de-duplication of the transactions."""
    from loglake.plans import audits, traffic, transactions
    from loglake.plans.inputs import lines_of, messages_of

    lines, messages = lines_of(spark, args.tables), messages_of(spark, args.tables)
    transactions.build_transaction_reports(spark, lines, messages, args.out)
    table_reports = {
        "daily_traffic_by_channel": traffic.run_daily_traffic_by_channel,
        "daily_summary": traffic.run_sms_mt_daily_counts,
        "daily_revenue_by_provider": traffic.run_daily_revenue_by_provider,
        "daily_revenue_by_operator": traffic.run_daily_revenue_by_operator,
        "traffic_pivot_operator_channel": traffic.run_traffic_pivot_operator_channel,
        "top_apps_by_sms_mt_per_day": traffic.run_top_apps_by_sms_mt_per_day,
        "top_apps_per_provider": traffic.run_top_apps_per_provider,
        "app_traffic_day_over_day": traffic.run_app_traffic_day_over_day,
        "hot_app_skew_report": traffic.run_hot_app_skew_report,
        "approx_subscribers_by_app_day": traffic.run_approx_subscribers_by_app_day,
        "time_stamp_formats": traffic.run_time_stamp_formats,
        "layer_overlap_by_day": transactions.run_layer_overlap_by_day,
        "batch_stream_agreement": transactions.run_batch_stream_agreement,
        "line_quality_by_file": audits.run_line_quality_by_file,
        "repeated_lines": audits.run_repeated_lines,
        "late_lines_by_day": audits.run_late_lines_by_day,
        "landing_lag_by_node": audits.run_landing_lag_by_node,
        "topic_partition_audit": audits.run_topic_partition_audit,
        "late_messages": audits.run_late_messages,
    }
    for name, run in table_reports.items():
        run(spark, args.tables).write.mode("overwrite").parquet(f"{args.out}/{name}")
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loglake", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("batch-view", help="landed log files to the batch view")
    b.add_argument("--input", required=True, help="folder of landed log files (searched recursively)")
    b.add_argument("--view", required=True, help="batch view folder, replaced on success")
    b.add_argument("--quarantine", help="folder for malformed lines; without it a bad line fails the run")
    b.add_argument("--preview", action="store_true", help="show up to 20 rows before publishing")
    b.set_defaults(run=batch_view)

    s = sub.add_parser("speed-view", help="Kafka topic to the speed view")
    s.add_argument("--bootstrap-servers", required=True)
    s.add_argument("--topics", required=True, help="comma-separated topic names")
    s.add_argument("--starting-offsets", help="for a new query only, e.g. earliest")
    s.add_argument("--view", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger-seconds", type=float)
    s.add_argument("--layout", choices=LAYOUTS, default="report", help="columns of the view; summary feeds summary")
    s.set_defaults(run=speed_view)

    f = sub.add_parser("spool-view", help="spool folder to the speed view")
    f.add_argument("--spool", required=True)
    f.add_argument("--view", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--max-files-per-trigger", type=int)
    f.add_argument("--trigger-seconds", type=float)
    f.add_argument("--layout", choices=LAYOUTS, default="report", help="columns of the view; summary feeds summary")
    f.set_defaults(run=spool_view)

    v = sub.add_parser("serve", help="refresh the report table from both views")
    v.add_argument("--batch-view", required=True)
    v.add_argument("--speed-view", required=True)
    v.add_argument("--table", required=True)
    v.add_argument("--location", help="storage folder when the table is created")
    v.add_argument("--checkpoint", required=True)
    v.add_argument("--period-seconds", type=float, default=10)
    v.set_defaults(run=serve)

    m = sub.add_parser("summary", help="publish the daily SMS MT summary")
    m.add_argument("--input", required=True, help="folder of landed log files")
    m.add_argument("--speed-summary-input", help="Parquet folder of summary-input rows from the speed layer")
    m.add_argument("--predicate", default=SMS_MT_PREDICATE, help="Spark SQL predicate over the summary columns")
    m.add_argument("--table", required=True)
    m.add_argument("--location")
    m.set_defaults(run=summary)

    r = sub.add_parser("reports", help="write every report over the lake's tables")
    r.add_argument("--tables", required=True, help="folder holding the lake's tables")
    r.add_argument("--out", required=True, help="folder to write one Parquet folder per report into")
    r.set_defaults(run=reports)
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO)
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"loglake {args.command}").getOrCreate()
    return args.run(spark, args)


if __name__ == "__main__":
    sys.exit(main())
