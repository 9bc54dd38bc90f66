"""Catalog tables and a JDBC table as publishing targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.sinks.files import publish_version
from loglake.workspace import VERSION


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    location: str | None = None,
    partitioned_by: Sequence[str] = (),
) -> None:
    """CREATE TABLE IF NOT EXISTS as Parquet; an existing table is left untouched."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet{parts}{where}")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace all rows of an unpartitioned Parquet table, matching columns by position.

    The rows are written to a new folder beside the current one, and the table is pointed at it
    once they are complete. A failed write leaves the table as it was, readers never see a half
    replaced table, and ``df`` may itself read from the table.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    rows = df.toDF(*target.names)
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    folder = publish_version(rows, location.split(f"/{VERSION}")[0])
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")


def overwrite_table_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions that ``df`` has rows for; other partitions stay as they are.

    A table insert takes the overwrite mode from the session, so it is switched to dynamic for
    this write only and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    conf = df.sparkSession.conf
    previous = conf.get(key, None)
    conf.set(key, "dynamic")
    try:
        df.write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            conf.unset(key)
        else:
            conf.set(key, previous)


def write_jdbc_overwrite(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int | None = None,
) -> None:
    """Replace the contents of a database table over JDBC.

    ``truncate`` keeps the table definition (and grants) instead of dropping it. Connection
    details and credentials always come from the caller. ``num_partitions`` caps concurrent
    connections to the database.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)
