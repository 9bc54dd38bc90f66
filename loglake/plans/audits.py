"""Data-quality audits of the landed files and the topic.

They answer operational questions: which files are dirty, which lines were landed twice, how late
lines land, and how far topic records run out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions import (
    day_prefix,
    event_time,
    field_at,
    field_count,
    field_of,
    has_fields,
    is_valid_utf8,
    payload_text,
    split_fields,
)
from loglake.operators.order import DEFAULT_BLOCK, with_running_max_before
from loglake.operators.parse import TOKENS, with_tokens
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import lines_of, messages_of
from loglake.spec import LOG_FIELD_NAMES, MIN_REPORT_FIELDS, position_of
from loglake.workspace import new_run_dir

# A line counts as late when its file landed more than this long after its event time.
LATE_LINE_SECONDS = 2 * 3600
# A record is late when its time is more than this far below the greatest earlier record time
# of its partition: the one-second watermark of the speed layer.
WATERMARK_MICROS = 1_000_000

MICROS = 1_000_000
DAY_MICROS = 86_400 * MICROS


def _f(name: str):
    return field_at(TOKENS, position_of(name))


def line_class():
    """The first class that applies to a line: blank, short, long, bad_time, else ok."""
    n = field_count(TOKENS)
    return (
        F.when(F.col("value") == F.lit(""), F.lit("blank"))
        .when(n < MIN_REPORT_FIELDS, F.lit("short"))
        .when(n > len(LOG_FIELD_NAMES), F.lit("long"))
        .when(event_time(_f("time_stamp")).isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def line_quality_by_file(lines: DataFrame) -> DataFrame:
    """Lines per file by class, and the span of the event times of its well-formed lines."""
    rows = with_tokens(lines).select(
        "file_path", "file_mtime", line_class().alias("cls"),
        event_time(_f("time_stamp")).alias("t"),
    )

    def n_of(cls: str):
        return F.count(F.when(F.col("cls") == F.lit(cls), 1)).alias(f"n_{cls}")

    ok_time = F.when(F.col("cls") == F.lit("ok"), F.col("t"))
    return rows.groupBy("file_path").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("n_lines"),
        n_of("ok"), n_of("blank"), n_of("short"), n_of("long"), n_of("bad_time"),
        F.min(ok_time).alias("min_time"),
        F.max(ok_time).alias("max_time"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line values landed at least twice, with copies, files and the first file.

    Most lines land once, so the 64-bit hashes that occur twice are found first and stored; only
    lines with one of them are grouped by their whole value. The stored table's size is known when
    the join is planned, so Spark sends a small one to all tasks and no other line is shuffled.
    """
    spark = lines.sparkSession
    landed = lines.where(F.col("value") != F.lit("")).withColumn("line_hash", F.xxhash64("value"))
    folder = new_run_dir(spark, "repeated-hashes")
    landed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("line_hash") \
        .hint("rebalance").write.parquet(folder)
    return (
        landed.join(spark.read.schema("line_hash bigint").parquet(folder), "line_hash", "left_semi")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("file_path").alias("first_file"),
        )
        .where(F.col("n_copies") >= 2)
    )


def late_lines_by_day(lines: DataFrame) -> DataFrame:
    """Per event day: lines with a real event time, how many landed over two hours late, and the
    greatest landing delay in whole seconds (rounded down)."""
    rows = with_tokens(lines).where(has_fields("value", MIN_REPORT_FIELDS))
    t = event_time(_f("time_stamp"))
    rows = rows.select(
        F.to_date(day_prefix(_f("time_stamp"))).alias("day"),
        (F.unix_micros("file_mtime") - F.unix_micros(t)).alias("delay_us"),
    ).where(F.col("delay_us").isNotNull())
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("delay_us") > LATE_LINE_SECONDS * MICROS, 1)).alias("n_late"),
        F.floor(F.max("delay_us") / F.lit(MICROS)).cast("bigint").alias("max_delay_s"),
    )


# The shipping node of a landed file, named by a path segment such as /node07/.
NODE_PATTERN = r"/(node[0-9]+)/"


def landing_lag_by_node(lines: DataFrame) -> DataFrame:
    """Per shipping node and landing day: files, lines, and how long files took to land.

    A file's lag is its modification time minus the newest real event time among its lines; a
    file is late when that exceeds two hours. Files whose path names no node are grouped under
    NULL. Two aggregations: per file (partial aggregation absorbs a huge file), then per node.
    """
    t = event_time(field_of("value", position_of("time_stamp")))
    per_file = lines.groupBy("file_path").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(t).alias("newest_event"),
    )
    node = F.regexp_extract("file_path", NODE_PATTERN, 1)
    lag_s = F.floor((F.unix_micros("file_mtime") - F.unix_micros("newest_event")) / F.lit(MICROS))
    return per_file.select(
        F.when(node != F.lit(""), node).alias("node"),
        F.date_from_unix_date(F.floor(F.unix_micros("file_mtime") / F.lit(DAY_MICROS)).cast("int"))
        .alias("landing_day"),
        "n_lines",
        lag_s.cast("bigint").alias("lag_s"),
    ).groupBy("node", "landing_day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count(F.when(F.col("lag_s") > LATE_LINE_SECONDS, 1)).alias("n_late_files"),
        F.max("lag_s").alias("max_lag_s"),
    )


def _with_watermark_lag(messages: DataFrame, block_size: int) -> DataFrame:
    """Records with ``prev_max``: the greatest record time among lower offsets of the partition,
    and ``lag_us``: how far the record's time falls below it (NULL for a partition's first)."""
    df = with_running_max_before(
        messages, ["topic", "partition"], "offset", "timestamp", "prev_max", block_size
    )
    return df.withColumn("lag_us", F.unix_micros("prev_max") - F.unix_micros("timestamp"))


def topic_partition_audit(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per topic partition: records, offset range and gaps, unusable payloads (NULL, invalid
    UTF-8, short), and how far record times run behind a one-second watermark of the partition."""
    valid = is_valid_utf8("value")
    # Payloads become three flags before the records are sorted by offset.
    flags = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.col("value").isNull().alias("is_null"), (~valid).alias("bad_utf8"),
        (valid & ~has_fields(payload_text("value"), MIN_REPORT_FIELDS)).alias("is_short"),
    )
    df = _with_watermark_lag(flags, block_size)
    return df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("n_gaps"),
        F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
        F.count(F.when(F.col("bad_utf8"), 1)).alias("n_bad_utf8"),
        F.count(F.when(F.col("is_short"), 1)).alias("n_short"),
        F.count(F.when(F.col("lag_us") > WATERMARK_MICROS, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(F.col("lag_us") > 0, F.col("lag_us"))), F.lit(0))
        .cast("bigint").alias("max_lag"),
    )


def late_messages(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Records behind a one-second watermark of their partition, for batch reprocessing."""
    stamp = field_at(split_fields(payload_text("value")), position_of("time_stamp"))
    days = messages.select("topic", "partition", "offset", "timestamp", day_prefix(stamp).alias("time_stamp"))
    df = _with_watermark_lag(days, block_size).where(F.col("lag_us") > WATERMARK_MICROS)
    return df.select(
        "topic", "partition", "offset", "timestamp",
        (F.col("prev_max") - F.expr("INTERVAL 1 SECOND")).alias("watermark"),
        F.col("lag_us").cast("bigint").alias("lag_us"),
        "time_stamp",
    )


# ---------------------------------------------------------------- (spark, root) entry points


def run_line_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    return line_quality_by_file(lines_of(spark, root))


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    return repeated_lines(lines_of(spark, root))


def run_late_lines_by_day(spark: SparkSession, root: str) -> DataFrame:
    return late_lines_by_day(lines_of(spark, root))


def run_landing_lag_by_node(spark: SparkSession, root: str) -> DataFrame:
    return landing_lag_by_node(lines_of(spark, root))


def run_topic_partition_audit(spark: SparkSession, root: str) -> DataFrame:
    return topic_partition_audit(messages_of(spark, root))


def run_late_messages(spark: SparkSession, root: str) -> DataFrame:
    return late_messages(messages_of(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LINE_QUALITY_BY_FILE_SQL = f"""
WITH c AS (
  SELECT file_path, file_mtime, {_sql.event_time('t[2]')} AS ts,
    CASE WHEN value = '' THEN 'blank' WHEN len(t) < 50 THEN 'short' WHEN len(t) > 60 THEN 'long'
         WHEN {_sql.event_time('t[2]')} IS NULL THEN 'bad_time' ELSE 'ok' END AS cls
  FROM (SELECT *, string_split(value, '|') AS t FROM sdp_log_lines)
)
SELECT file_path, max(file_mtime) AS file_mtime, count(*) AS n_lines,
       count(*) FILTER (WHERE cls = 'ok') AS n_ok, count(*) FILTER (WHERE cls = 'blank') AS n_blank,
       count(*) FILTER (WHERE cls = 'short') AS n_short, count(*) FILTER (WHERE cls = 'long') AS n_long,
       count(*) FILTER (WHERE cls = 'bad_time') AS n_bad_time,
       min(ts) FILTER (WHERE cls = 'ok') AS min_time, max(ts) FILTER (WHERE cls = 'ok') AS max_time
FROM c GROUP BY 1
"""

REPEATED_LINES_SQL = """
SELECT value, count(*) AS n_copies, count(DISTINCT file_path) AS n_files, min(file_path) AS first_file
FROM sdp_log_lines WHERE value <> '' GROUP BY 1 HAVING count(*) >= 2
"""

LATE_LINES_BY_DAY_SQL = f"""
WITH v AS (
  SELECT CAST(ts AS DATE) AS day,
         epoch_us(file_mtime) - epoch_us(ts) AS delay_us
  FROM (
    SELECT file_mtime, {_sql.event_time('t[2]')} AS ts
    FROM (SELECT *, string_split(value, '|') AS t FROM sdp_log_lines) WHERE len(t) >= 50
  ) WHERE ts IS NOT NULL
)
SELECT day, count(*) AS n_lines, count(*) FILTER (WHERE delay_us > 7200000000) AS n_late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM v GROUP BY 1
"""

_PARTITION_LAGS = """
  SELECT *, epoch_us(prev_max) - epoch_us("timestamp") AS lag_us FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM sdp_messages
  )
"""

TOPIC_PARTITION_AUDIT_SQL = f"""
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS n_gaps,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS n_bad_utf8,
       count(*) FILTER (WHERE try(decode(value)) IS NOT NULL
                        AND len(string_split(try(decode(value)), '|')) < 50) AS n_short,
       count(*) FILTER (WHERE lag_us > 1000000) AS n_late,
       coalesce(max(lag_us) FILTER (WHERE lag_us > 0), 0)::BIGINT AS max_lag
FROM ({_PARTITION_LAGS}) GROUP BY 1, 2
"""

LATE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", prev_max - INTERVAL 1 SECOND AS watermark,
       lag_us::BIGINT AS lag_us, substr(string_split({_sql.PAYLOAD_TEXT}, '|')[2], 1, 10) AS time_stamp
FROM ({_PARTITION_LAGS}) WHERE lag_us > 1000000
"""

LANDING_LAG_BY_NODE_SQL = f"""
WITH per_file AS (
  SELECT file_path, max(file_mtime) AS file_mtime, count(*) AS n_lines,
         max({_sql.event_time("string_split(value, '|')[2]")}) AS newest_event
  FROM sdp_log_lines GROUP BY 1
), f AS (
  SELECT nullif(regexp_extract(file_path, '/(node[0-9]+)/', 1), '') AS node,
         CAST(file_mtime AS DATE) AS landing_day, n_lines,
         CAST(floor((epoch_us(file_mtime) - epoch_us(newest_event)) / 1000000) AS BIGINT) AS lag_s
  FROM per_file
)
SELECT node, landing_day, count(*) AS n_files, sum(n_lines)::BIGINT AS n_lines,
       count(*) FILTER (WHERE lag_s > 7200) AS n_late_files, max(lag_s) AS max_lag_s
FROM f GROUP BY 1, 2
"""
