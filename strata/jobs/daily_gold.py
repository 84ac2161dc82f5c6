"""Bring the gold tables up to date with a day's landing, without joining everything again.

The day's orders and customers are few.  Only their rows are built anew: the
lines of landed orders, and the orders that landed or whose customer did.  All
other rows are carried over by one scan without a shuffle of their own, as
long as there are at most ``BROADCAST_KEYS`` landed keys to send to every task.

Each table's new version is committed under the day's run.  A run that
stopped starts from the versions before it, so repeating it, or applying the
same landing again, ends in the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.layer_jobs import _silver_products
from strata.jobs.refresh import DEFAULT_RUN_TS, Inputs, dataset_store, run_key
from strata.plans import layers
from strata.schemas import ORDER_FIELDS, PARTITION_COLUMNS
from strata.session import materialize
from strata.sinks.tables import TableStore, TableVersion

LINES, ORDERS, CUSTOMERS = "gold_order_items_products", "gold_order_customers", "silver_customers"

#: Landed keys are sent to every task only up to this measured count.
BROADCAST_KEYS = 2_000_000


def landed_keys(keys: DataFrame) -> DataFrame:
    """Different ``keys``, sent to every task unless there are too many."""
    keys = materialize(keys.distinct())
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def split_rows(rows: DataFrame, changed: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with none of the ``changed`` keys, and those with any; each frame of keys has one column of ``rows``."""
    kept, gone = rows, []
    for keys in changed:
        gone.append(kept.join(keys, keys.columns, "left_semi"))
        kept = kept.join(keys, keys.columns, "left_anti")
    return kept.select(*rows.columns), reduce(DataFrame.unionByName, gone).select(*rows.columns)


def row_changes(removed: DataFrame, added: DataFrame) -> tuple[int, int]:
    """How many rows are new and how many are gone, equal rows counted as often as they occur."""
    signed = added.withColumn("_n", F.lit(1)).unionByName(removed.withColumn("_n", F.lit(-1)))
    net = signed.groupBy(*added.columns).agg(F.sum("_n").alias("_n"))
    counts = net.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return counts[0] or 0, counts[1] or 0


class DailyGold:
    """The gold tables and the customers behind them, as stored before and after one landing."""

    def __init__(self, spark: SparkSession, data_dir: str, run_ts, store: TableStore | None = None):
        self.inputs, self.key = Inputs(spark, data_dir), run_key(run_ts, data_dir)
        self.store = store or TableStore(spark, dataset_store(spark, data_dir).root + "/daily")
        self.products = materialize(_silver_products(spark, data_dir))
        landed = layers.bronze_orders(self.inputs("order_yaml"), run_ts)
        self.landed_orders = materialize(layers.latest_orders(landed).select(*ORDER_FIELDS))
        self.landed_customers = materialize(layers.silver_customers(
            layers.bronze_customers(self.inputs("customer_json"), run_ts)))

    def before(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table as it stood before this landing; built from the load history the first time."""
        earlier = [v for v in self.store.commits(name) if v.run_key != self.key]
        return self.store.read_version(earlier[-1] if earlier else self.store.write(name, build(), run_key="history"))

    def replace(self, name: str, before: DataFrame, changed: Sequence[DataFrame], added: DataFrame) -> tuple[TableVersion, int, int]:
        """Store ``before`` with the rows of ``changed`` keys replaced by ``added``; rows added and removed."""
        added = materialize(added.select(*before.columns))
        kept, gone = split_rows(before, changed)
        version = self.store.write(name, kept.unionByName(added), run_key=self.key)
        return version, *row_changes(gone, added)

    def history_orders(self) -> DataFrame:
        """The orders of the load history, stored for the tables built from them."""
        orders = layers.silver_orders(self.inputs("order_feed")).select(*ORDER_FIELDS)
        return self.store.read_version(self.store.write("history_orders", orders, run_key="history"))

    def apply(self) -> list[tuple[str, int, int, int]]:
        """Update all tables; name, rows, rows added and rows removed of both gold tables."""
        orders = None if self.store.exists(LINES) and self.store.exists(ORDERS) else self.history_orders()
        customers = self.before(CUSTOMERS, lambda: layers.silver_customers(self.inputs("customer_feed")))
        lines = self.before(LINES, lambda: layers.gold_order_items_products(layers.silver_order_items(orders), self.products))
        gold = self.before(ORDERS, lambda: layers.gold_order_customers(orders, customers))

        landed = landed_keys(self.landed_orders.select("code_order_id"))
        new_lines = layers.gold_order_items_products(layers.silver_order_items(self.landed_orders), self.products)
        counts = [(LINES, *self.replace(LINES, lines, [landed], new_lines))]

        # Orders that didn't land but whose customer did keep their own columns, once each.
        moved = landed_keys(self.landed_customers.select(F.col("id").alias("code_customer_id")))
        others = gold.join(moved, "code_customer_id", "left_semi").join(landed, "code_order_id", "left_anti").select(
            *ORDER_FIELDS).dropDuplicates(["code_order_id"])
        orders_again = materialize(self.landed_orders.unionByName(others))
        ids = landed_keys(self.landed_customers.select("id"))
        customers_now = customers.join(ids, "id", "left_anti").unionByName(self.landed_customers.select(*customers.columns))
        new_orders = layers.gold_order_customers(orders_again, customers_now)
        counts.append((ORDERS, *self.replace(ORDERS, gold, [landed, moved], new_orders)))
        self.store.write(CUSTOMERS, customers_now, PARTITION_COLUMNS, run_key=self.key)
        return [(name, version.rows, added, removed) for name, version, added, removed in counts]


def incremental_gold_refresh_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Apply the landed orders and customers to both gold tables and count the rows that changed."""
    return spark.createDataFrame(DailyGold(spark, data_dir, run_ts).apply(),
                                 "table_name string, rows bigint, rows_added bigint, rows_removed bigint")
