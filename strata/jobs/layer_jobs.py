"""Jobs over a data folder: each builds one table or report of the pipeline.

Every job takes a session and the folder holding the input tables, and
returns a DataFrame.  Jobs that produce a stored table write it through the
table store (replaced whole) and return the stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.weight import clean_size, weight_in_grams
from strata.jobs.refresh import (DEFAULT_RUN_TS, Inputs, Refresh, RefreshStopped, dataset_store, extract_summary,
                                  quarantine, run_key)
from strata.operators import nested, relational
from strata.operators.metadata import add_date_partitions
from strata.plans import layers
from strata.schemas import CUSTOMER_ATTRIBUTE_CODES, CUSTOMER_FIELDS, ORDER_FIELDS, PARTITION_COLUMNS
from strata.sinks.catalogue import data_dictionary, publish
from strata.sinks.csv_export import export_csv, read_csv_export
from strata.sinks.tables import TableStore, write_partitioned_table
from strata.sources import delimited, json_records, yaml_records


def _store(spark: SparkSession, data_dir: str | None = None) -> TableStore:
    return dataset_store(spark, data_dir)


def _stored(spark: SparkSession, name: str, df: DataFrame, partition_by=(), run_ts=None,
            data_dir: str | None = None, one_load: bool = False) -> DataFrame:
    store = _store(spark, data_dir)
    version = store.write(name, df, partition_by=partition_by, run_key=run_key(run_ts) if run_ts else None, one_load=one_load)
    return store.read_version(version)


# ---------------------------------------------------------------- silver and gold

def silver_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = layers.silver_orders(Inputs(spark, data_dir)("order_feed"))
    return _stored(spark, "silver_orders", orders, PARTITION_COLUMNS, data_dir=data_dir)


def silver_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    items = layers.silver_order_items(layers.silver_orders(Inputs(spark, data_dir)("order_feed")))
    return _stored(spark, "silver_order_items", items, data_dir=data_dir)


def _silver_products(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return layers.silver_products(layers.bronze_products(Inputs(spark, data_dir)("product_lines"), run_ts))


def silver_products_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return _stored(spark, "silver_products", _silver_products(spark, data_dir, run_ts), PARTITION_COLUMNS, run_ts, data_dir=data_dir,
                   one_load=True)


def silver_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = layers.silver_customers(Inputs(spark, data_dir)("customer_feed"))
    return _stored(spark, "silver_customers", customers, PARTITION_COLUMNS, data_dir=data_dir)


def gold_order_items_products_frame(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    items = layers.silver_order_items(layers.silver_orders(Inputs(spark, data_dir)("order_feed")))
    return layers.gold_order_items_products(items, _silver_products(spark, data_dir, run_ts))


def gold_order_items_products_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return _stored(spark, "gold_order_items_products", gold_order_items_products_frame(spark, data_dir, run_ts), data_dir=data_dir)


def gold_order_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    gold = layers.gold_order_customers(layers.silver_orders(inputs("order_feed")),
                                       layers.silver_customers(inputs("customer_feed")))
    return _stored(spark, "gold_order_customers", gold, data_dir=data_dir)


def one_row_per_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return layers.one_row_per_order(layers.silver_orders(inputs("order_feed")),
                                    layers.silver_customers(inputs("customer_feed")))


# ---------------------------------------------------------------- operators on the history

def dedupe_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version per customer id with its twelve fields and load time."""
    return layers.latest_customers(Inputs(spark, data_dir)("customer_feed")).select(*CUSTOMER_FIELDS, "datalog")


def number_rows_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's loaded versions numbered 1..n in load order, with n."""
    rows = Inputs(spark, data_dir)("order_feed").where(F.col("code_order_id").isNotNull()).select(
        "code_order_id", "datalog", "date_update", "status")
    numbered = relational.number_rows_per_key(rows, ["code_order_id"], ["datalog", "date_update"],
                                              name="version_no", count_name="versions")
    return numbered.select("code_order_id", "datalog", "date_update", "status",
                           F.col("version_no").cast("int").alias("version_no"), "versions")


def normalize_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grams for every distinct raw size text of the accepted catalogue lines."""
    sizes = delimited.read_delimited(Inputs(spark, data_dir)("product_lines")).select("product_size").distinct()
    return sizes.select("product_size", clean_size("product_size").alias("normalized_size"),
                        weight_in_grams("product_size").alias("peso_em_g"))


def flatten_map_array_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history = Inputs(spark, data_dir)("customer_feed")
    return nested.flatten_array(history, ["id", "datalog"], "addresses", position="position")


def flatten_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history = Inputs(spark, data_dir)("customer_feed")
    return nested.flatten_record(history, ["id", "datalog"], "extension_attributes")


def pivot_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text column per attribute code present among the newest customer versions."""
    latest = layers.latest_customers(Inputs(spark, data_dir)("customer_feed"))
    with_codes = latest.where(F.exists("custom_attributes", lambda a: a["attribute_code"].isNotNull()))
    codes = nested.discover_codes(with_codes, "custom_attributes")
    return nested.pivot_attributes(with_codes, "id", "custom_attributes", codes)


def distinct_map_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.distinct_map_keys(Inputs(spark, data_dir)("customer_feed"), "id", "custom_attributes")


# ---------------------------------------------------------------- sources and bronze

def read_yaml_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yaml_records.read_yaml_records(Inputs(spark, data_dir)("order_yaml"), "orders")


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = yaml_records.parse_yaml_files(Inputs(spark, data_dir)("order_yaml"), "orders").where(
        F.col("reason").isNull())
    return yaml_records.conform_records(parsed, with_report=True)


def read_json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_records.read_json_records(Inputs(spark, data_dir)("customer_json"), "customers")


def read_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.read_delimited(Inputs(spark, data_dir)("product_lines"), "¢")


def infer_product_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.infer_column_types(Inputs(spark, data_dir)("product_lines"), "¢")


def typed_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with every column in the type that its own values allow."""
    return delimited.read_typed(Inputs(spark, data_dir)("product_lines"), "¢")


def flatten_open_records_job(spark: SparkSession, data_dir: str, field: str = "addresses") -> DataFrame:
    """One row per element of a list in the customer documents, one column per key found in the data."""
    return json_records.read_open_records(Inputs(spark, data_dir)("customer_json"), field)


def _bronze_with_rejects(spark, data_dir, name, bronze: DataFrame, rejects: DataFrame, run_ts) -> DataFrame:
    store = _store(spark, data_dir)
    key = run_key(run_ts)
    store.write("quarantine_" + name.split("_", 1)[1], rejects, partition_by=(), run_key=key)
    version = store.write(name, bronze, partition_by=PARTITION_COLUMNS, run_key=key, one_load=True)
    return store.read_version(version)


def bronze_orders_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    files = Inputs(spark, data_dir)("order_yaml")
    rejects = yaml_records.yaml_rejects(files).select("file_name", "reason", "detail")
    return _bronze_with_rejects(spark, data_dir, "bronze_orders", layers.bronze_orders(files, run_ts), rejects, run_ts)


def bronze_customers_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    files = Inputs(spark, data_dir)("customer_json")
    rejects = json_records.json_rejects(files).select("file_name", "reason")
    return _bronze_with_rejects(spark, data_dir, "bronze_customers", layers.bronze_customers(files, run_ts), rejects, run_ts)


def bronze_products_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    lines = Inputs(spark, data_dir)("product_lines")
    rejects = delimited.delimited_rejects(lines).select("file_name", "line_no", "reason")
    return _bronze_with_rejects(spark, data_dir, "bronze_products", layers.bronze_products(lines, run_ts), rejects, run_ts)


def quarantine_malformed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    rejects = quarantine(inputs("order_yaml"), inputs("customer_json"), inputs("product_lines"))
    return _stored(spark, "quarantine", rejects, data_dir=data_dir)


# ---------------------------------------------------------------- sinks

def write_partitioned_table_job(spark: SparkSession, data_dir: str,
                                field_partition: str | None = "year_partition,month_partition,day_partition"
                                ) -> DataFrame:
    """Store the order history partitioned by its descriptor's columns and summarise what was stored."""
    rows = add_date_partitions(Inputs(spark, data_dir)("order_feed"), "datalog")
    store = _store(spark, data_dir)
    version = write_partitioned_table(store, "order_history_partitioned", rows, field_partition)
    stored = store.read_version(version)
    # Partition values follow from datalog, so grouping by them too leaves the groups unchanged.
    parts = [c if c in stored.columns else F.lit(None).cast("string").alias(c) for c in PARTITION_COLUMNS]
    keyed = stored.select("code_order_id", "datalog", "source_file", *parts)
    return keyed.groupBy("code_order_id", "datalog", "source_file", *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"))


def export_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver orders as a headed CSV folder and return the files read back."""
    orders = layers.silver_orders(Inputs(spark, data_dir)("order_feed"))
    store = _store(spark, data_dir)
    path = f"{store.root}/exports/silver_orders"
    export_csv(orders, path)
    return read_csv_export(spark, path, orders.schema)


def _run(spark: SparkSession, data_dir: str, run_ts, resume=False, on_commit=None) -> Refresh:
    return Refresh(spark, data_dir, _store(spark, data_dir), run_ts=run_ts, resume=resume, on_commit=on_commit)


def gold_extracts_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Build silver and gold over the load history, export the four extracts, summarise the folders."""
    run = _run(spark, data_dir, run_ts)
    run.bronze_to_silver(with_landing=False)
    run.silver_to_gold()
    return extract_summary(spark, run.store)


def landing_to_bronze_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    run = _run(spark, data_dir, run_ts)
    return run.report(run.landing_to_bronze())


def bronze_to_silver_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    run = _run(spark, data_dir, run_ts)
    return run.report(run.bronze_to_silver(with_landing=False))


def silver_to_gold_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    run = _run(spark, data_dir, run_ts)
    run.bronze_to_silver(with_landing=False)
    return run.report(run.silver_to_gold())


#: Published name of each silver and gold table.
PUBLISHED = {
    "order": "silver_orders", "order_items": "silver_order_items", "clientes": "silver_customers",
    "produtos": "silver_products", "order_items_products": "gold_order_items_products",
    "order_clientes": "gold_order_customers",
}


def publish_tables_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS, schema: str = "context_layer") -> DataFrame:
    """Build the silver and gold tables, give them names for SQL, and return their data dictionary."""
    run = _run(spark, data_dir, run_ts)
    run.bronze_to_silver(with_landing=False)
    run.gold_tables()
    for name, table in PUBLISHED.items():
        publish(spark, run.versions[table], schema, name)
    return data_dictionary(spark, schema, PUBLISHED)


def full_refresh_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    run = _run(spark, data_dir, run_ts)
    return run.report(run.full())


def refresh_after_stop_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                           stop_during: str = "silver_customers") -> DataFrame:
    """Stop a refresh while one table is being written, then start it again with the same run time.

    The stopped attempt leaves that table's files uncommitted, so no reader
    sees them.  The second attempt finds the tables the first one committed
    under this run and reuses them, builds the rest, and ends with the same
    tables as one uninterrupted refresh.
    """
    def stop(name: str) -> None:
        if name == stop_during:
            raise RefreshStopped(name)

    store, name = _store(spark, data_dir), uuid.uuid4().hex[:8]
    try:
        Refresh(spark, data_dir, store, run_ts=run_ts, resume=True, before_commit=stop, run_name=name).full()
    except RefreshStopped:
        pass
    run = Refresh(spark, data_dir, store, run_ts=run_ts, resume=True, run_name=name)
    return run.report(run.full())
