"""Declared schemas of the retail entities and the table descriptors.

The order record layout is fixed (all fields nullable, every item field text);
the customer layout follows the load history.  ``TableSpec`` carries what the
bronze descriptor column records: the key, the date column the partitions come
from, and the partition columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The six text fields of an order line, in declared order.
ITEM_FIELDS = ("base_price", "item_id", "product_id", "qty_canceled", "qty_invoiced", "qty_ordered")

ITEM_TYPE = T.StructType([T.StructField(name, T.StringType()) for name in ITEM_FIELDS])
ITEMS_TYPE = T.ArrayType(ITEM_TYPE)

# The ten order fields, in declared order, with their types.
ORDER_SCHEMA = T.StructType([
    T.StructField("code_customer_id", T.LongType()),
    T.StructField("code_order_id", T.LongType()),
    T.StructField("date_create", T.StringType()),
    T.StructField("date_delivered", T.StringType()),
    T.StructField("date_update", T.StringType()),
    T.StructField("items", ITEMS_TYPE),
    T.StructField("region_delivery", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("val_ordered", T.DoubleType()),
    T.StructField("val_paid", T.DoubleType()),
])
ORDER_FIELDS = tuple(f.name for f in ORDER_SCHEMA.fields)

ADDRESS_TYPE = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("default_shipping", T.BooleanType()),
    T.StructField("default_billing", T.BooleanType()),
])
EXTENSION_TYPE = T.StructType([
    T.StructField("is_subscribed", T.BooleanType()),
    T.StructField("customer_child", T.ArrayType(T.StringType())),
])
ATTRIBUTE_TYPE = T.StructType([
    T.StructField("attribute_code", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The twelve customer fields, in load-history order.
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("gender", T.LongType()),
    T.StructField("taxvat", T.StringType()),
    T.StructField("addresses", T.ArrayType(ADDRESS_TYPE)),
    T.StructField("extension_attributes", EXTENSION_TYPE),
    T.StructField("custom_attributes", T.ArrayType(ATTRIBUTE_TYPE)),
])
CUSTOMER_FIELDS = tuple(f.name for f in CUSTOMER_SCHEMA.fields)

# Catalogue fields of the product files, as their header names them.
PRODUCT_FIELDS = ("code_product_id", "product_name", "brand", "product_size", "list_price")

# Attribute codes that silver customers always carry as columns, sorted by name.
CUSTOMER_ATTRIBUTE_CODES = ("change_password_required", "child_qty", "customer_status", "loyalty_tier")

PARTITION_COLUMNS = ("year_partition", "month_partition", "day_partition")

DESCRIPTOR_TYPE = T.StructType([
    T.StructField("table_pk", T.StringType()),
    T.StructField("date_partition", T.StringType()),
    T.StructField("field_partition", T.StringType()),
])


@dataclass(frozen=True)
class TableSpec:
    """What a stored table is keyed and partitioned by."""

    name: str
    keys: tuple[str, ...]
    date_column: str = "datalog"
    partitions: tuple[str, ...] = PARTITION_COLUMNS
    extra: dict = field(default_factory=dict)

    @property
    def field_partition(self) -> str:
        return ",".join(self.partitions)


ORDERS_SPEC = TableSpec("orders", ("code_order_id",))
CUSTOMERS_SPEC = TableSpec("customers", ("id",))
PRODUCTS_SPEC = TableSpec("products", ("code_product_id",))
