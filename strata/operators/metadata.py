"""Ingest metadata: load time, table descriptor and load-date partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import timestamp_literal, utc_date_parts
from strata.schemas import PARTITION_COLUMNS, TableSpec

INGEST_COLUMNS = ("datalog", "table_infos")


def stamp_ingest_time(df: DataFrame, run_ts=None, name: str = "datalog") -> DataFrame:
    """Add one load timestamp shared by every row (``current_timestamp()`` if none is given)."""
    value: Column = F.current_timestamp() if run_ts is None else timestamp_literal(run_ts)
    return df.withColumn(name, value)


def descriptor_column(spec: TableSpec) -> Column:
    """The constant ``table_infos`` struct describing a table's key and partitioning."""
    return F.struct(
        F.lit(",".join(spec.keys)).alias("table_pk"),
        F.lit(spec.date_column).alias("date_partition"),
        F.lit(spec.field_partition).alias("field_partition"),
    )


def attach_descriptor(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumn("table_infos", descriptor_column(spec))


def add_date_partitions(df: DataFrame, date_column: str = "datalog") -> DataFrame:
    """Year, zero-padded month and day text of ``date_column``'s UTC date."""
    return df.withColumns(utc_date_parts(date_column))


def drop_ingest_metadata(df: DataFrame) -> DataFrame:
    """Remove load time and descriptor; partitions stay."""
    return df.drop(*INGEST_COLUMNS)


def land(df: DataFrame, spec: TableSpec, run_ts) -> DataFrame:
    """Stamp, describe and partition rows for a bronze table in one projection."""
    return (df.transform(stamp_ingest_time, run_ts)
              .transform(attach_descriptor, spec)
              .transform(add_date_partitions, spec.date_column))


def resolve_partitioning(columns, field_partition: str | None) -> list[str]:
    """Partition columns named by a descriptor's comma-separated list.

    When the list is absent or names a column the rows lack, fall back to the
    year/month/day columns that exist, and to none when none exist.
    """
    present = set(columns)
    if field_partition:
        named = [c.strip() for c in field_partition.split(",") if c.strip()]
        if named and all(c in present for c in named):
            return named
    return [c for c in PARTITION_COLUMNS if c in present]
