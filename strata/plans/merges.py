"""Upserts of landed records into current-state tables, and incremental silver orders.

Without a table format that merges in place, an upsert is expressed as the
same keyed de-duplication the silver layer uses, applied over the stored
state plus the new rows, and stored as a new version of the table.  Because
"newest wins" is idempotent, applying the same rows twice leaves the state
unchanged, which is what makes reruns and restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import dedupe_latest
from strata.plans.layers import ORDER_TIEBREAK
from strata.schemas import CUSTOMER_FIELDS, ORDER_FIELDS


def upsert_orders(state: DataFrame, landed: DataFrame) -> DataFrame:
    """Per order id the row with the greatest ``datalog`` then ``date_update`` text, over both inputs.

    Both inputs carry the ten order fields, ``datalog`` and ``from_landing``.
    """
    cols = [*ORDER_FIELDS, "datalog", "from_landing"]
    rows = state.select(*cols).unionByName(landed.select(*cols))
    return dedupe_latest(rows, ["code_order_id"], ["datalog", "date_update"], drop_null_keys=True,
                         tiebreak=ORDER_TIEBREAK, then=("items",))


def upsert_customers(state: DataFrame, landed: DataFrame) -> DataFrame:
    """Per customer id the row with the greatest ``datalog`` then ``updated_at`` text, over both inputs."""
    cols = [*CUSTOMER_FIELDS, "datalog", "from_landing"]
    rows = state.select(*cols).unionByName(landed.select(*cols))
    return dedupe_latest(rows, ["id"], ["datalog", "updated_at"], drop_null_keys=True)


def with_origin(df: DataFrame, from_landing: bool) -> DataFrame:
    return df.withColumn("from_landing", F.lit(from_landing))
