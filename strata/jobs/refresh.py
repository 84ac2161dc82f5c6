"""The daily refresh as Spark jobs: landing to bronze, bronze to silver, silver to gold.

Each stage reads what the previous one stored, so one configuration names
every table.  A refresh is keyed by its run time: every table it writes is
committed under that run, and a refresh started again with the same run
time and ``resume=True`` reuses the tables already committed and redoes the
rest.  A table write that stopped part-way was never committed, so it is
never read.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import layers
from strata.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, PARTITION_COLUMNS
from strata.sinks.csv_export import export_csv, read_csv_export
from strata.sinks.tables import TableStore
from strata.sources.delimited import delimited_rejects
from strata.sources.json_records import json_rejects
from strata.sources.tables import read_input
from strata.session import materialize
from strata.sources.yaml_records import parse_yaml_files, yaml_rejects

# Run time used when a job is started without one: later than every load in the history.
DEFAULT_RUN_TS = "2025-01-01 08:00:00"

QUARANTINE_SCHEMA = "source string, file_name string, line_no int, raw_text string, reason string"

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])

# Extract name -> the stored table it exports.
EXTRACTS = (
    ("order_items_products", "gold_order_items_products"),
    ("order_customers", "gold_order_customers"),
    ("customers", "silver_customers"),
    ("products", "silver_products"),
)


class RefreshStopped(RuntimeError):
    """Raised by a stop hook to end a refresh part-way."""


def run_key(run_ts, data_dir: str | None = None) -> str:
    """A refresh's identity: its run time, and the input folder it reads when one is given."""
    if isinstance(run_ts, _dt.datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S")
    key = "run-" + str(run_ts).replace("-", "").replace(":", "").replace(" ", "T")
    if data_dir is not None:
        key += "-" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return key


def dataset_store(spark: SparkSession, data_dir: str | None = None) -> TableStore:
    """The table store for jobs over one input folder, in its own namespace under the warehouse root."""
    from strata.sinks.tables import default_root

    if data_dir is None:
        return TableStore(spark)
    name = data_dir.rstrip("/").rsplit("/", 1)[-1]
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return TableStore(spark, f"{default_root(spark)}/{name}-{digest}")


@dataclass
class Inputs:
    """The input tables of a data folder."""

    spark: SparkSession
    data_dir: str

    def __call__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)


@dataclass
class Refresh:
    """One keyed refresh: stores each table once per run and reports row counts."""

    spark: SparkSession
    data_dir: str
    store: TableStore
    run_ts: str = DEFAULT_RUN_TS
    resume: bool = False
    on_commit: Callable[[str], None] | None = None
    before_commit: Callable[[str], None] | None = None
    run_name: str = ""  # tells runs for the same time apart; a resumed run takes the stopped one's
    counts: dict = field(default_factory=dict)
    versions: dict = field(default_factory=dict)
    _parsed: DataFrame | None = field(default=None, repr=False)

    @property
    def key(self) -> str:
        return run_key(self.run_ts, self.data_dir) + (f"-{self.run_name}" if self.run_name else "")

    def read(self, name: str) -> DataFrame:
        """This run's version of a table it has stored or resumed."""
        return self.store.read_version(self.versions[name])

    def committed(self, name: str):
        done = self.store.commits(name, run_key=self.key)
        return done[-1] if done else None

    def inputs(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = (),
              one_load: bool = False) -> DataFrame:
        """The run's version of ``name``: reused when already committed by this run, else built and stored."""
        if self.resume:
            done = self.committed(name)
            if done is not None:
                self.counts[name] = done.rows
                self.versions[name] = done
                return self.store.read_version(done)
        hook = (lambda: self.before_commit(name)) if self.before_commit is not None else None
        version = self.store.write(name, build(), partition_by=partition_by, run_key=self.key, before_commit=hook,
                                   one_load=one_load)
        self.counts[name] = version.rows
        self.versions[name] = version
        if self.on_commit is not None:
            self.on_commit(name)
        return self.store.read_version(version)

    def report(self, names: Sequence[str]) -> DataFrame:
        return self.spark.createDataFrame([(n, int(self.counts[n])) for n in names], COUNTS_SCHEMA)

    # ------------------------------------------------------------ stage 1

    def parsed_order_files(self) -> DataFrame:
        """The landing YAML files parsed once per run, for both the bronze rows and the quarantine."""
        if self._parsed is None:
            self._parsed = materialize(parse_yaml_files(self.inputs("order_yaml")))
        return self._parsed

    def landed_orders(self) -> DataFrame:
        return layers.bronze_orders_with_source(self.inputs("order_yaml"), self.run_ts, parsed=self.parsed_order_files())

    def landing_to_bronze(self) -> list[str]:
        self.table("bronze_orders", self.landed_orders, PARTITION_COLUMNS, one_load=True)
        self.table("bronze_customers",
                   lambda: layers.bronze_customers(self.inputs("customer_json"), self.run_ts, keep_source=True),
                   PARTITION_COLUMNS, one_load=True)
        self.table("bronze_products", lambda: layers.bronze_products(self.inputs("product_lines"), self.run_ts),
                   PARTITION_COLUMNS, one_load=True)
        self.table("quarantine", lambda: quarantine(self.inputs("order_yaml"), self.inputs("customer_json"),
                                                    self.inputs("product_lines"), self.parsed_order_files()))
        return ["bronze_orders", "bronze_customers", "bronze_products", "quarantine"]

    # ------------------------------------------------------------ stage 2

    def order_history(self, with_landing: bool) -> DataFrame:
        history = self.inputs("order_feed").select(*ORDER_FIELDS, "datalog", "source_file")
        if with_landing:
            landed = self.read("bronze_orders").select(*ORDER_FIELDS, "datalog", "source_file")
            history = history.unionByName(landed)
        return history

    def customer_history(self, with_landing: bool) -> DataFrame:
        history = self.inputs("customer_feed").select(*CUSTOMER_FIELDS, "datalog", "source_file")
        if with_landing:
            landed = self.read("bronze_customers").select(*CUSTOMER_FIELDS, "datalog", "source_file")
            history = history.unionByName(landed)
        return history

    def bronze_to_silver(self, with_landing: bool = False) -> list[str]:
        if "bronze_products" not in self.versions:
            self.table("bronze_products", lambda: layers.bronze_products(self.inputs("product_lines"), self.run_ts),
                       PARTITION_COLUMNS)
        self.table("silver_orders", lambda: layers.silver_orders(self.order_history(with_landing)), PARTITION_COLUMNS)
        self.table("silver_order_items", lambda: layers.silver_order_items(self.read("silver_orders")))
        self.table("silver_customers", lambda: layers.silver_customers(self.customer_history(with_landing)),
                   PARTITION_COLUMNS)
        self.table("silver_products", lambda: layers.silver_products(self.read("bronze_products")),
                   PARTITION_COLUMNS, one_load=True)
        return ["silver_orders", "silver_order_items", "silver_customers", "silver_products"]

    # ------------------------------------------------------------ stage 3

    def gold_tables(self) -> list[str]:
        self.table("gold_order_items_products", lambda: layers.gold_order_items_products(
            self.read("silver_order_items"), self.read("silver_products")))
        self.table("gold_order_customers", lambda: layers.gold_order_customers(
            self.read("silver_orders"), self.read("silver_customers")))
        return ["gold_order_items_products", "gold_order_customers"]

    def silver_to_gold(self) -> list[str]:
        names = self.gold_tables()
        for extract, source in EXTRACTS:
            version = self.versions.get(source) or self.store.current(source)
            export_csv(self.store.read_version(version), extract_path(self.store, extract))
            self.counts["extract_" + extract] = version.rows
            names.append("extract_" + extract)
        return names

    def full(self) -> list[str]:
        names = self.landing_to_bronze()
        names += self.bronze_to_silver(with_landing=True)
        names += [n for n in self.silver_to_gold() if not n.startswith("extract_")]
        return names


def quarantine(order_files: DataFrame, customer_files: DataFrame, product_lines: DataFrame,
               parsed_orders: DataFrame | None = None) -> DataFrame:
    """Every landing unit that cannot be loaded, with its source, raw text and reason."""
    orders = yaml_rejects(order_files, parsed=parsed_orders).select(
        F.lit("orders").alias("source"), "file_name", F.lit(None).cast("int").alias("line_no"), "raw_text", "reason")
    customers = json_rejects(customer_files).select(
        F.lit("customers").alias("source"), "file_name", F.lit(None).cast("int").alias("line_no"), "raw_text", "reason")
    products = delimited_rejects(product_lines).select(
        F.lit("products").alias("source"), "file_name", "line_no", "raw_text", "reason")
    return orders.unionByName(customers).unionByName(products)


def extract_path(store: TableStore, extract: str) -> str:
    return f"{store.root}/exports/{extract}"


def extract_summary(spark: SparkSession, store: TableStore, extracts=EXTRACTS) -> DataFrame:
    """Per extract folder: data lines written and the header's field count, read from the files."""
    rows = []
    for extract, source in extracts:
        path = extract_path(store, extract)
        schema = store.read(source).schema
        data_lines = read_csv_export(spark, path, schema).count()
        header = spark.read.option("header", "false").option("multiLine", "true").csv(path)
        rows.append((extract, int(data_lines), len(header.columns)))
    return spark.createDataFrame(rows, "extract string, rows bigint, columns int")
