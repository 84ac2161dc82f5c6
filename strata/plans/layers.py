"""The retail tables of each layer, as DataFrame-to-DataFrame builds.

Bronze lands the landing files with load metadata; silver keeps the newest
version of every order, customer and product and flattens them; gold joins
them for reporting.  These functions only describe plans — writing is the
caller's choice (see ``strata.jobs.refresh``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.weight import clean_size, weight_in_grams
from strata.operators.metadata import add_date_partitions, drop_ingest_metadata, land
from strata.operators.nested import attribute_value, flatten_array
from strata.operators.relational import dedupe_latest, join_items_products, join_orders_customers
from strata.schemas import (CUSTOMER_ATTRIBUTE_CODES, CUSTOMER_FIELDS, CUSTOMERS_SPEC, ITEM_FIELDS, ORDER_FIELDS,
                            ORDERS_SPEC, PARTITION_COLUMNS, PRODUCT_FIELDS, PRODUCTS_SPEC)
from strata.sources.delimited import read_delimited
from strata.sources.json_records import read_json_records
from strata.sources.yaml_records import read_yaml_records

# Versions still tied on load time and update text are told apart by their scalar fields, and only then by
# their items, so reports that never read the (wide) items array do not have to scan it.
ORDER_TIEBREAK = tuple(f for f in ORDER_FIELDS if f != "items")
CUSTOMER_SCALARS = ("id", "created_at", "dob", "email", "firstname", "gender", "lastname", "taxvat", "updated_at")
ADDRESS_COLUMNS = ("default_billing", "region_code", "country", "default_shipping")
PRODUCT_DETAIL_COLUMNS = ("product_name", "brand", "product_size", "list_price", "peso_em_g")


# ---------------------------------------------------------------- bronze

def bronze_orders(order_files: DataFrame, run_ts, root_key: str = "orders") -> DataFrame:
    """Order records of the accepted YAML files, stamped with ``run_ts``, descriptor and partitions."""
    records = read_yaml_records(order_files, root_key).select(*ORDER_FIELDS)
    return land(records, ORDERS_SPEC, run_ts)


def bronze_orders_with_source(order_files: DataFrame, run_ts, root_key: str = "orders",
                              parsed: DataFrame | None = None) -> DataFrame:
    """As ``bronze_orders``, keeping each record's file as ``source_file``."""
    records = read_yaml_records(order_files, root_key, parsed=parsed).select(
        *ORDER_FIELDS, F.col("file_name").alias("source_file"))
    return land(records, ORDERS_SPEC, run_ts)


def bronze_customers(customer_files: DataFrame, run_ts, root_key: str = "customers",
                     keep_source: bool = False) -> DataFrame:
    """Customer records of the usable JSON documents, stamped like bronze orders."""
    extra = [F.col("file_name").alias("source_file")] if keep_source else []
    records = read_json_records(customer_files, root_key).select(*CUSTOMER_FIELDS, *extra)
    return land(records, CUSTOMERS_SPEC, run_ts)


def bronze_products(product_lines: DataFrame, run_ts, sep: str = "¢") -> DataFrame:
    """Accepted catalogue lines as rows, with their file and line number, stamped like bronze orders."""
    rows = read_delimited(product_lines, sep).select(
        *PRODUCT_FIELDS, F.col("file_name").alias("source_file"), "line_no")
    return land(rows, PRODUCTS_SPEC, run_ts)


# ---------------------------------------------------------------- silver

def latest_orders(order_history: DataFrame, items: bool = True) -> DataFrame:
    """Newest loaded version per order id (greatest ``datalog``, then ``date_update`` text), with ``datalog``.

    Without ``items`` versions that differ in nothing else stay tied: for callers that don't read the column.
    """
    rows = order_history.select(*ORDER_FIELDS, "datalog")
    return dedupe_latest(rows, ["code_order_id"], ["datalog", "date_update"], drop_null_keys=True,
                         tiebreak=ORDER_TIEBREAK, then=("items",) if items else ())


def silver_orders(order_history: DataFrame, items: bool = True) -> DataFrame:
    """One row per order: its newest version, partitioned by that version's load date."""
    return latest_orders(order_history, items).transform(add_date_partitions, "datalog").transform(drop_ingest_metadata)


def silver_order_items(orders: DataFrame) -> DataFrame:
    """One row per order line, ``item_pos`` its 1-based place in the array."""
    return flatten_array(orders, "code_order_id", "items", ITEM_FIELDS, position="item_pos")


def latest_customers(customer_history: DataFrame) -> DataFrame:
    """Newest loaded version per customer id (greatest ``datalog``, then ``updated_at`` text), with ``datalog``."""
    rows = customer_history.select(*CUSTOMER_FIELDS, "datalog")
    return dedupe_latest(rows, ["id"], ["datalog", "updated_at"], drop_null_keys=True)


def flatten_customers(latest: DataFrame, attribute_codes=CUSTOMER_ATTRIBUTE_CODES) -> DataFrame:
    """Customer-by-address rows from one version per customer, all lookups inside the row.

    Attributes and extension fields are read from the customer's own row and
    addresses exploded in place, so no join back to the customer is needed.
    ``cli_rn`` numbers a customer's rows from the last address of the array,
    which is what ordering by ``updated_at`` (equal for the one kept version)
    with ties by position descending gives.
    """
    parts = add_date_partitions(latest, "datalog")
    exploded = parts.select(
        *CUSTOMER_SCALARS, *PARTITION_COLUMNS,
        F.posexplode_outer("addresses").alias("_pos", "_addr"),
        F.size(F.coalesce("addresses", F.array())).alias("_n"),
        "custom_attributes", "extension_attributes")
    return exploded.select(
        *CUSTOMER_SCALARS, *PARTITION_COLUMNS,
        *[F.col("_addr")[c].alias(c) for c in ADDRESS_COLUMNS],
        *[attribute_value(F.col("custom_attributes"), code).alias(code) for code in attribute_codes],
        F.col("extension_attributes.is_subscribed").alias("is_subscribed"),
        F.col("extension_attributes.customer_child").alias("customer_child"),
        F.when(F.col("_pos").isNull(), F.lit(1)).otherwise(F.col("_n") - F.col("_pos")).cast("int").alias("cli_rn"),
    )


def silver_customers(customer_history: DataFrame, attribute_codes=CUSTOMER_ATTRIBUTE_CODES) -> DataFrame:
    return flatten_customers(latest_customers(customer_history), attribute_codes)


def silver_products(bronze: DataFrame) -> DataFrame:
    """Newest catalogue line per product (greatest file name, then line), with size cleaned and grams."""
    rows = bronze.where(F.col("code_product_id").isNotNull())
    latest = dedupe_latest(rows, ["code_product_id"], ["source_file", "line_no"])
    return latest.select(
        "code_product_id", "product_name", "brand", clean_size("product_size").alias("product_size"),
        "list_price", *PARTITION_COLUMNS, weight_in_grams("product_size").alias("peso_em_g"))


# ---------------------------------------------------------------- gold

def gold_order_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's details; lines naming no known product drop out."""
    catalogue = products.select("code_product_id", *PRODUCT_DETAIL_COLUMNS)
    joined = join_items_products(items, catalogue)
    return joined.select(*items.columns, *PRODUCT_DETAIL_COLUMNS)


def _customer_columns(customers: DataFrame) -> list[str]:
    return [c for c in customers.columns if c not in PARTITION_COLUMNS]


def gold_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order once per address row of its customer; orders of unknown customers kept once."""
    order_cols = [c for c in orders.columns if c not in PARTITION_COLUMNS]
    cust_cols = _customer_columns(customers)
    joined = join_orders_customers(orders.select(*order_cols), customers.select(*cust_cols))
    return joined.select(*order_cols, *cust_cols)


def one_row_per_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """As ``gold_order_customers`` with each customer reduced to its ``cli_rn = 1`` row first."""
    return gold_order_customers(orders, customers.where(F.col("cli_rn") == 1))
