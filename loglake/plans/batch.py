"""The batch layer: landed log lines to the batch view of six report fields.

Three ways to build it:

* ``build_batch_view_strict`` fails the whole run on any malformed line, so no report row is
  ever published from a partly broken landing; the earlier view stays as it was.
* ``build_batch_view_quarantine`` keeps going and sets malformed lines aside with a reason.
* ``build_batch_view_incremental`` takes only files not taken by an earlier run, appending
  their rows; a stopped or restarted run neither repeats nor skips a file.

All of them are narrow pipelines (scan, split, project, write) with no shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.operators.parse import batch_report_rows, classify_lines
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import lines_of
from loglake.sinks.files import publish_from_staging, publish_version
from loglake.sources.files import stream_landed_lines
from loglake.sources.views import read_view
from loglake.spec import REPORT, Layout
from loglake.workspace import current_version, new_run_dir

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ["value", "file_path", "reason"]
PREVIEW_ROWS = 20


class MalformedLogError(RuntimeError):
    """A strict batch run met a malformed line and wrote nothing."""


def _is_malformed_failure(exc: BaseException) -> bool:
    return "malformed log line" in str(exc)


def empty_view(spark: SparkSession, layout: Layout = REPORT) -> DataFrame:
    """A view with the layout's columns and no rows."""
    return spark.createDataFrame([], layout.schema())


def read_view_or_empty(spark: SparkSession, path: str, layout: Layout = REPORT) -> DataFrame:
    """The view at ``path``, or an empty one when no run has written it yet."""
    return read_view(spark, path, layout) if current_version(spark, path) else empty_view(spark, layout)


def preview(view: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of a view, in no defined order: what the batch job shows before writing."""
    return view.limit(n)


def build_batch_view_strict(
    spark: SparkSession,
    lines: DataFrame,
    view_path: str,
    layout: Layout = REPORT,
    show_preview: bool = False,
) -> None:
    """Overwrite the view with one report row per line, or fail leaving it untouched.

    The failure check runs inside the job that writes the view's new version, so a malformed line
    stops it before that version counts.
    """
    try:
        version = publish_version(batch_report_rows(lines, layout, strict=True), view_path)
    except Exception as exc:
        if _is_malformed_failure(exc):
            raise MalformedLogError(str(exc).splitlines()[0][:500]) from exc
        raise
    if show_preview:
        preview(spark.read.parquet(version)).show(PREVIEW_ROWS, truncate=False)


def build_batch_view_quarantine(
    spark: SparkSession,
    lines: DataFrame,
    view_path: str,
    quarantine_path: str,
    layout: Layout = REPORT,
) -> None:
    """Overwrite the view with the well-formed lines and the quarantine with the others.

    One pass classifies every line into a staging folder of this run (bad lines keep their text
    and file, good ones only their report fields); the view and the quarantine are then
    replaced from it, only after that pass succeeded, the view last. The staging copy is not partitioned, so
    no task has to sort its rows by outcome.
    """
    staged = new_run_dir(spark, "batch-view-staging")
    rows = classify_lines(lines, layout)
    good = F.col("reason").isNull()
    rows = rows.select(
        *layout.names,
        F.when(~good, F.col("value")).alias("value"),
        F.when(~good, F.col("file_path")).alias("file_path"),
        "reason",
    )
    rows.write.parquet(staged)
    publish_from_staging(spark, staged, [
        (quarantine_path, "reason IS NOT NULL", QUARANTINE_COLUMNS),
        (view_path, "reason IS NULL", layout.names),
    ])


def build_batch_view_incremental(
    spark: SparkSession,
    landing_folder: str,
    view_path: str,
    quarantine_path: str,
    files_log_path: str,
    checkpoint: str,
    layout: Layout = REPORT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take every landed file not taken before and append its rows to the view.

    The file source's checkpoint remembers each file it has taken, so a rerun or a restarted run
    only sees new files, whatever their modification times. Each micro-batch writes its rows
    under its own batch number, replacing that batch number only, so replaying a batch after a
    failure does not duplicate rows. The files each batch took are logged beside the view.
    """
    stream = stream_landed_lines(spark, landing_folder, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        bad = F.col("reason").isNotNull()
        classified = classify_lines(batch, layout).select(
            *layout.names, F.when(bad, F.col("value")).alias("value"), "file_path", "reason",
            F.lit(batch_id).alias("batch_id")).persist()
        try:
            dynamic = {"partitionOverwriteMode": "dynamic"}
            (classified.where("reason IS NULL").select(*layout.names, "batch_id")
             .write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(view_path))
            (classified.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS, "batch_id")
             .write.mode("overwrite").options(**dynamic).partitionBy("batch_id")
             .parquet(quarantine_path))
            (classified.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
             .withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").options(**dynamic).partitionBy("batch_id")
             .parquet(files_log_path))
        finally:
            classified.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- (spark, root) entry points


def run_batch_view_strict(spark: SparkSession, root: str) -> DataFrame:
    """The strict batch view after a run over all landed lines; no rows if the run failed."""
    view = new_run_dir(spark, "batch-view")
    try:
        build_batch_view_strict(spark, lines_of(spark, root), view, show_preview=True)
    except MalformedLogError as exc:
        log.warning("strict batch run failed, view left as it was: %s", exc)
    return read_view_or_empty(spark, view)


def run_batch_view_quarantine(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "batch-view")
    build_batch_view_quarantine(spark, lines_of(spark, root), f"{run}/view", f"{run}/quarantine")
    return read_view(spark, f"{run}/view")


def run_preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 rows of the batch view, parsed from as many lines as that takes."""
    return preview(batch_report_rows(lines_of(spark, root), strict=False))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BATCH_VIEW_SQL = f"SELECT * FROM {_sql.BATCH_REPORT_ROWS}"

# The strict run publishes every line's row, or nothing at all when any line is malformed.
BATCH_VIEW_STRICT_SQL = f"""
SELECT * FROM {_sql.BATCH_REPORT_ROWS}
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT string_split(value, '|') AS t FROM sdp_log_lines)
  WHERE len(t) < 50 OR length(t[2]) < 10
)
"""
