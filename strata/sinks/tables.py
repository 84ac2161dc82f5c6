"""Stored tables: whole-table replacement with an atomic switch to the new version.

Each write of a table goes to a fresh version folder under the store's root.
Only after Spark's job commit has finished is a row written to the table's
commit log, naming the version, its row count, schema and partition columns.
Readers always open the latest committed version, so a write that stops
part-way is never visible, and a replaced table keeps no rows of the old one.
Each commit is a small Parquet file in a folder of its own, so that any number
of writers can commit at once, and a reader opens only its table's commits.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.metadata import resolve_partitioning

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("partition_by", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])


@dataclass(frozen=True)
class TableVersion:
    table_name: str
    version: str
    path: str
    run_key: str | None
    rows: int
    partition_by: tuple[str, ...]
    schema: T.StructType
    format: str
    note: str | None = None


def default_root(spark: SparkSession) -> str:
    """The store root: ``strata.warehouse.dir`` if set, else a folder in the session's warehouse."""
    explicit = spark.conf.get("strata.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strata"


class TableStore:
    """Named tables under one root folder, each replaced whole on every write."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def commit_path(self, table_name: str | None = None) -> str:
        return f"{self.root}/_commits" + (f"/{table_name}" if table_name else "")

    def _commits(self, table_name: str | None) -> list:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(
                self.commit_path(table_name)).collect()
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def commits(self, table_name: str | None = None, run_key: str | None = None) -> list[TableVersion]:
        """Committed versions, oldest first, optionally for one table or run."""
        out = []
        for r in sorted(self._commits(table_name), key=lambda r: (r["committed_at"], r["version"])):
            if table_name is not None and r["table_name"] != table_name:
                continue
            if run_key is not None and r["run_key"] != run_key:
                continue
            out.append(TableVersion(r["table_name"], r["version"], r["path"], r["run_key"], r["rows"],
                                    tuple(p for p in (r["partition_by"] or "").split(",") if p),
                                    T.StructType.fromJson(json.loads(r["schema_json"])), r["format"],
                                    r["note"]))
        return out

    def current(self, table_name: str) -> TableVersion | None:
        versions = self.commits(table_name)
        return versions[-1] if versions else None

    def exists(self, table_name: str) -> bool:
        return self.current(table_name) is not None

    def write(self, table_name: str, df: DataFrame, partition_by: Sequence[str] | None = (),
              run_key: str | None = None, fmt: str = "parquet", note: str | None = None,
              field_partition: str | None = None, before_commit=None, one_load: bool = False) -> TableVersion:
        """Replace ``table_name`` whole with ``df``.

        ``partition_by`` names the partition columns directly; ``field_partition``
        is a descriptor's comma-separated list, resolved against the rows'
        columns with the year/month/day fallback.  ``one_load`` says that all
        rows share their partition values: they are written where they are.
        """
        if field_partition is not None or partition_by is None:
            parts = resolve_partitioning(df.columns, field_partition)
        else:
            parts = list(partition_by)
        version = f"{(run_key or 'adhoc')}-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        version = version.replace(":", "").replace(" ", "T")
        path = f"{self.root}/{table_name}/{version}"
        if parts and not one_load:
            # Group rows by partition value before writing, so each partition folder gets a few large
            # files instead of one small file per task; adaptive execution splits a skewed partition.
            df = df.hint("rebalance", *parts)
        writer = df.write.mode("overwrite").format(fmt)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.save(path)
        # Counting the written Parquet files reads only their footers.
        rows = self.spark.read.format(fmt).schema(df.schema).load(path).count()
        committed = TableVersion(table_name, version, path, run_key, rows, tuple(parts), df.schema, fmt, note)
        if before_commit is not None:
            before_commit()
        self._append_commit(committed)
        return committed

    def _append_commit(self, v: TableVersion) -> None:
        row = (v.table_name, v.version, v.path, v.run_key, v.rows, ",".join(v.partition_by),
               v.schema.json(), v.format, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), v.note)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.parquet(
            f"{self.commit_path(v.table_name)}/{uuid.uuid4()}")

    def append(self, table_name: str, df: DataFrame, batch: str, note: str | None = None) -> TableVersion:
        """Add one batch of rows to an append-only table; rewriting the same batch replaces it.

        Each batch goes to its own folder and becomes visible with its commit,
        so a batch that stopped part-way adds nothing and a replayed batch is
        written once.
        """
        path = f"{self.root}/{table_name}/batch={batch}"
        df.write.mode("overwrite").parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        committed = TableVersion(table_name, f"batch={batch}", path, None, rows, (), df.schema, "parquet",
                                 note if note is not None else "append")
        self._append_commit(committed)
        return committed

    def read_appended(self, table_name: str, schema: T.StructType | None = None, without: str | None = None) -> DataFrame:
        """All committed batches of an append-only table (each batch once, its latest commit) but ``without``."""
        latest = {v.version: v for v in self.commits(table_name) if v.version != f"batch={without}"}
        if not latest:
            if schema is None:
                raise LookupError(f"table {table_name} has no committed batch under {self.root}")
            return self.spark.createDataFrame([], schema)
        first = next(iter(latest.values()))
        use = schema or first.schema
        return self.spark.read.schema(use).parquet(*[v.path for v in latest.values()])

    def read_version(self, v: TableVersion) -> DataFrame:
        """Open a committed version with its stored schema, so partition text stays text."""
        df = self.spark.read.format(v.format).schema(v.schema).load(v.path)
        return df.select(*[f.name for f in v.schema.fields])

    def read(self, table_name: str) -> DataFrame:
        v = self.current(table_name)
        if v is None:
            raise LookupError(f"table {table_name} has no committed version under {self.root}")
        return self.read_version(v)


def read_table(store: TableStore, name: str) -> DataFrame:
    """Scan a stored table by name."""
    return store.read(name)


def write_partitioned_table(store: TableStore, name: str, df: DataFrame, field_partition: str | None,
                            run_key: str | None = None) -> TableVersion:
    """Replace a table whole, partitioned by a descriptor's columns (year/month/day fallback)."""
    return store.write(name, df, field_partition=field_partition if field_partition is not None else "",
                       run_key=run_key)


def write_table(store: TableStore, name: str, df: DataFrame, run_key: str | None = None) -> TableVersion:
    """Replace an unpartitioned table whole."""
    return store.write(name, df, partition_by=(), run_key=run_key)
