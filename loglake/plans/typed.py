"""Landed log lines as a typed transaction table, stored by day.

Days are partitions, so a query for some days reads only their folders, and of those only the columns
it needs. Lines go from the scan to their day's folder without a shuffle: landed files hold an hour of
one node, so a task meets few days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions import day_prefix, event_time, field_at, field_of, has_fields, money
from loglake.operators.parse import SHORT_LINE, TOKENS, with_tokens
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import lines_of
from loglake.sinks.files import publish_version
from loglake.spec import LOG_FIELD_NAMES, MIN_REPORT_FIELDS, position_of
from loglake.workspace import current_version, new_run_dir

BAD_TIME = "bad_time"
TIMES = ("time_stamp", "request_receive")
AMOUNTS = ("charge_amount", "configured_charge_amount", "sp_revenue", "balance_sp", "total_amount_sp")
#: The most digits before the point that an amount's type holds.
AMOUNT_DIGITS = 36


def _type_of(name: str) -> T.DataType:
    return T.TimestampType() if name in TIMES else T.DecimalType(38, 2) if name in AMOUNTS else T.StringType()


SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                       *(T.StructField(name, _type_of(name)) for name in LOG_FIELD_NAMES[:MIN_REPORT_FIELDS])])


def _typed(name: str) -> Column:
    text = field_at(TOKENS, position_of(name))
    if name in TIMES:
        text = event_time(text)
    elif name in AMOUNTS:
        text = F.when(F.length(F.substring_index(text, ".", 1)) <= AMOUNT_DIGITS, money(text))
    return text.alias(name)


def rejection() -> Column:
    """Why a line has no row in the typed table, or NULL."""
    return F.when(~has_fields("value", MIN_REPORT_FIELDS), F.lit(SHORT_LINE)) \
        .when(event_time(field_of("value", position_of("time_stamp"))).isNull(), F.lit(BAD_TIME))


def typed_transactions(lines: DataFrame) -> DataFrame:
    """A row for each line with a real event time: its UTC day, then fields 1 to 50 with their types.
    Amounts and times of another form are NULL; texts are as they came."""
    names = [field.name for field in SCHEMA.fields[1:]]
    return with_tokens(lines.where(rejection().isNull()), upto=MIN_REPORT_FIELDS).select(
        day_prefix(field_at(TOKENS, position_of("time_stamp"))).cast("date").alias("day"), *map(_typed, names))


def build_typed_transactions(lines: DataFrame, path: str, quarantine_path: str) -> None:
    """Replace the table at ``path``, after the rejected lines with their file and reason at
    ``quarantine_path``. If either write fails, the table stays as it was."""
    rejected = lines.select("value", "file_path", rejection().alias("reason")).where("reason IS NOT NULL")
    publish_version(rejected, quarantine_path)
    publish_version(typed_transactions(lines), path, partition_by=["day"])


def read_typed_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The table; a condition on ``day`` skips the other days' folders."""
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.schema(SCHEMA).parquet(current).select(*SCHEMA.names)


def run_typed_transaction_table(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "typed")
    build_typed_transactions(lines_of(spark, root), f"{run}/transactions", f"{run}/quarantine")
    return read_typed_transactions(spark, f"{run}/transactions")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _typed_sql(position: int, name: str) -> str:
    text = f"t[{position}]"
    if name in TIMES:
        return f"{_sql.event_time(text)} AS {name}"
    if name in AMOUNTS:
        return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,36}}(\\.[0-9]{{1,2}})?') "
                f"THEN CAST({text} AS DECIMAL(38,2)) END AS {name}")
    return f"{text} AS {name}"


TYPED_TRANSACTIONS_SQL = f"""
SELECT CAST({_sql.event_time('t[2]')} AS DATE) AS day,
       {", ".join(_typed_sql(i + 1, name) for i, name in enumerate(LOG_FIELD_NAMES[:MIN_REPORT_FIELDS]))}
FROM (SELECT string_split(value, '|') AS t FROM sdp_log_lines)
WHERE len(t) >= 50 AND {_sql.event_time('t[2]')} IS NOT NULL
"""
