"""Silver layer rules on small made-up histories, including copies, late loads and odd rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.relational import dedupe_latest
from strata.plans import layers
from strata.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA

DAY1, DAY2 = dt.datetime(2024, 3, 1, 8, 0, 0), dt.datetime(2024, 3, 2, 8, 0, 0)
HISTORY = T.StructType(CUSTOMER_SCHEMA.fields + [T.StructField("datalog", T.TimestampType()),
                                                 T.StructField("source_file", T.StringType())])


def _customer(cid, day, regions, child_qty):
    addresses = [(r, "LA", True, False) for r in regions] if regions is not None else None
    attrs = [("child_qty", v) for v in child_qty] if child_qty is not None else None
    return (cid, "2020-01-01 00:00:00", "2024-01-01 00:00:00", "1990-01-01", f"c{cid}@mail.test", "Ana", "Silva", 1,
            "00000000001", addresses, (True, []), attrs, day, "f.json")


def test_silver_customers_small_case(spark):
    rows = [_customer(1, DAY2, ["AA"], ["0"]), _customer(2, DAY2, ["BB", "CC"], ["2"]),
            _customer(3, DAY2, None, None), _customer(4, DAY1, ["DD"], ["9"]), _customer(4, DAY2, ["EE"], ["1", "5"]),
            _customer(4, DAY2, ["EE"], ["1", "5"]), _customer(5, DAY2, [], [None, "7"])]
    out = layers.silver_customers(spark.createDataFrame(rows, HISTORY))
    got = sorted((r["id"], r["region_code"], r["child_qty"], r["cli_rn"]) for r in out.collect())
    assert got == [(1, "AA", "0", 1), (2, "BB", "2", 2), (2, "CC", "2", 1), (3, None, None, 1), (4, "EE", "1", 1),
                   (5, None, "7", 1)]
    first = out.where("id = 1").first()
    assert (first["year_partition"], first["month_partition"], first["day_partition"]) == ("2024", "03", "02")
    assert out.columns[-1] == "cli_rn" and out.columns[9:12] == ["year_partition", "month_partition", "day_partition"]


ORDER_HISTORY = T.StructType(ORDER_SCHEMA.fields + [T.StructField("datalog", T.TimestampType()),
                                                    T.StructField("source_file", T.StringType())])


def _order(oid, day, update, status, items=()):
    return (7, oid, "2024-01-01 10:00:00", None, update, list(items), " na ", status, 10.0, None, day, "o.yaml")


def test_silver_orders_load_time_wins_and_copies_collapse(spark):
    rows = [_order(1, DAY1, "2024-02-10 00:00:00", "complete"), _order(1, DAY2, "2024-02-01 00:00:00", "pending"),
            _order(2, DAY2, None, "a"), _order(2, DAY2, "2024-01-01 00:00:00", "b"), _order(3, DAY1, "x", "c"),
            _order(3, DAY1, "x", "c"), _order(None, DAY2, "z", "d")]
    out = {r["code_order_id"]: r for r in layers.silver_orders(spark.createDataFrame(rows, ORDER_HISTORY)).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["status"] == "pending"  # the later load wins even with an older update time
    assert out[2]["status"] == "b"  # a null update time sorts lowest
    assert out[1]["region_delivery"] == " na "


def test_order_items_keep_equal_lines(spark):
    line = ("1,50", "1", "7", "0", "1", "1")
    rows = [_order(1, DAY1, "u", "s", [line, line]), _order(2, DAY1, "u", "s", [])]
    df = spark.createDataFrame(rows, ORDER_HISTORY)
    items = layers.silver_order_items(layers.silver_orders(df)).collect()
    assert sorted((r["code_order_id"], r["item_pos"]) for r in items) == [(1, 1), (1, 2)]


def test_dedupe_is_idempotent_and_independent_of_partitioning(spark):
    df = spark.read.parquet(f"{__import__('os').environ['TEST_DATA_DIR']}/odd/customer_feed.parquet")

    def run(frame):
        out = dedupe_latest(frame.drop("source_file"), ["id"], ["datalog", "updated_at"], drop_null_keys=True)
        return sorted(map(repr, out.select("id", F.to_json(F.struct("*")).alias("j")).collect()))

    once = run(df)
    assert run(df.repartition(7, "email")) == once
    again = dedupe_latest(dedupe_latest(df.drop("source_file"), ["id"], ["datalog", "updated_at"], drop_null_keys=True),
                          ["id"], ["datalog", "updated_at"])
    assert sorted(map(repr, again.select("id", F.to_json(F.struct("*")).alias("j")).collect())) == once
