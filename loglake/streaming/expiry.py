"""A speed view from which records can be expired while its stream runs.

The stream writes every micro-batch to a folder under its number. Expiry writes what stays of the
micro-batches so far as a new version, which names the last of them; readers take the newest complete
version and the micro-batches after it. So the view changes in one step, records that stream in during
an expiry are in later micro-batches, and the stream's checkpoint is never touched.

A micro-batch that a version covers is no longer read. The stream removes those that it wrote itself
once the version is old enough for readers that began before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.functions import field_of, is_transaction_id
from loglake.operators.parse import line_problem, speed_report_rows
from loglake.sinks.files import KEEP_SECONDS, publish_version
from loglake.spec import REPORT, FieldSpec, Layout, position_of
from loglake.streaming.sinks import BATCH_ID, UPTO, covered_upto, remove_covered, write_batch_partition
from loglake.workspace import complete_versions, path_exists

#: The report's columns after the transaction id, by which records expire.
REPORT_WITH_ID = Layout((FieldSpec("id", position_of("id")), *REPORT.fields))


def start_expirable_view(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                         keep_seconds: float = KEEP_SECONDS) -> StreamingQuery:
    """Stream topic records to the view at ``path``, one row each, exactly once across restarts."""
    written: set[int] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, f"{path}/records")
        written.add(batch_id)
        remove_covered(batch.sparkSession, f"{path}/records", f"{path}/kept", written, keep_seconds)

    writer = speed_report_rows(records, REPORT_WITH_ID).writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The view's rows and the last micro-batch among them."""
    versions = complete_versions(spark, f"{path}/kept")
    last, columns = covered_upto(versions), REPORT_WITH_ID.ddl()
    rows = spark.read.schema(columns).parquet(versions[-1]) if versions else spark.createDataFrame([], columns)
    if not path_exists(spark, f"{path}/records"):
        return rows, last
    later = spark.read.schema(f"{columns}, {BATCH_ID} BIGINT").parquet(f"{path}/records").where(F.col(BATCH_ID) > last)
    newest = later.agg(F.max(BATCH_ID)).first()[0]
    if newest is None:
        return rows, last
    return rows.unionByName(later.where(F.col(BATCH_ID) <= newest).drop(BATCH_ID)), newest


def read_expirable_view(spark: SparkSession, path: str) -> DataFrame:
    """All records that have not expired: the transaction id and the report's columns."""
    return _snapshot(spark, path)[0]


def landed_ids(lines: DataFrame) -> DataFrame:
    """Ids of the transactions that well-formed landed lines hold."""
    ident = field_of("value", position_of("id"))
    return lines.where(line_problem("value").isNull() & is_transaction_id(ident)).select(ident.alias("id"))


def expire_landed(lines: DataFrame, path: str, keep_seconds: float = KEEP_SECONDS) -> None:
    """Drop the records whose transaction a landed line holds; all others stay as often as they occur.
    Running it again changes nothing more. Records without a real id are not joined, so any number of
    them may share the same text in its place."""
    rows, upto = _snapshot(lines.sparkSession, path)
    real = is_transaction_id("id")
    left = rows.where(real).join(landed_ids(lines), "id", "left_anti").unionByName(rows.where(~real))
    publish_version(left, f"{path}/kept", keep_seconds, note=f"{UPTO}{upto}")
