"""Stored tables: text partitions survive, replacement is whole, stopped writes stay invisible, refresh resumes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.jobs.refresh import Refresh, RefreshStopped
from strata.sinks.tables import TableStore, write_partitioned_table
from tests.conftest import data_dir


def test_partition_text_and_whole_replacement(spark, scratch):
    store = TableStore(spark, scratch + "/store")
    first = spark.createDataFrame([(1, "2024", "03", "01"), (2, "2024", "03", "02")],
                                  "k int, year_partition string, month_partition string, day_partition string")
    v = write_partitioned_table(store, "t", first, "year_partition,month_partition,day_partition")
    assert v.partition_by == ("year_partition", "month_partition", "day_partition")
    back = store.read("t")
    assert back.schema == first.schema and sorted(r["month_partition"] for r in back.collect()) == ["03", "03"]
    second = spark.createDataFrame([(3, "2024", "04", "09")], first.schema)
    write_partitioned_table(store, "t", second, "no_such_column")
    assert [r["k"] for r in store.read("t").collect()] == [3]


def test_fallback_partitioning_uses_present_columns(spark, scratch):
    store = TableStore(spark, scratch + "/store")
    df = spark.createDataFrame([(1, "2024")], "k int, year_partition string")
    assert write_partitioned_table(store, "t", df, None).partition_by == ("year_partition",)
    assert write_partitioned_table(store, "u", df.drop("year_partition"), None).partition_by == ()


def test_write_stopped_before_commit_is_invisible(spark, scratch):
    store = TableStore(spark, scratch + "/store")
    store.write("t", spark.createDataFrame([(1,)], "k int"))

    def stop():
        raise RefreshStopped("t")

    with pytest.raises(RefreshStopped):
        store.write("t", spark.createDataFrame([(2,), (3,)], "k int"), before_commit=stop)
    assert [r["k"] for r in store.read("t").collect()] == [1]


def test_refresh_resumed_after_stop_equals_uninterrupted(spark, scratch):
    src = data_dir("sf0.001")
    clean = Refresh(spark, src, TableStore(spark, scratch + "/a"), run_ts="2025-01-01 08:00:00")
    expected = {r["table_name"]: r["rows"] for r in clean.report(clean.full()).collect()}

    store = TableStore(spark, scratch + "/b")

    def stop(name):
        if name == "silver_customers":
            raise RefreshStopped(name)

    with pytest.raises(RefreshStopped):
        Refresh(spark, src, store, run_ts="2025-01-01 08:00:00", resume=True, before_commit=stop).full()
    assert store.commits("silver_orders") and not store.commits("silver_customers")
    again = Refresh(spark, src, store, run_ts="2025-01-01 08:00:00", resume=True)
    got = {r["table_name"]: r["rows"] for r in again.report(again.full()).collect()}
    assert got == expected
    assert len(store.commits("silver_orders")) == 1  # reused, not rewritten
    for name in ("silver_customers", "gold_order_customers"):
        a = clean.store.read(name).select(F.to_json(F.struct("*")).alias("j"))
        b = store.read(name).select(F.to_json(F.struct("*")).alias("j"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parallel_writers_all_commit(spark, scratch):
    store = TableStore(spark, scratch + "/parallel")
    with ThreadPoolExecutor(8) as pool:
        written = list(pool.map(lambda i: store.write(f"t{i % 3}", spark.range(i)), range(24)))
    assert len(store.commits()) == 24
    assert {v.version for i in range(3) for v in store.commits(f"t{i}")} == {v.version for v in written}


def test_stopped_refresh_ignores_tables_of_other_runs(spark, scratch):
    store = TableStore(spark, scratch + "/runs")
    first = Refresh(spark, "", store, run_ts="2025-01-01 08:00:00")
    first.table("t", lambda: spark.range(1))
    other = Refresh(spark, "", store, run_ts="2025-01-01 08:00:00", resume=True, run_name="other")
    assert other.table("t", lambda: spark.range(2)).count() == 2


def test_rows_of_one_load_are_written_where_they_are(spark, tmp_path):
    """One file per task in the load's folder, and the rows read back whole; other writes are grouped first."""
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "'2025' AS year")
    store = TableStore(spark, str(tmp_path))
    files = {}
    for one_load in (True, False):
        version = store.write("loads", rows, ["year"], one_load=one_load)
        assert sorted(r["id"] for r in store.read_version(version).collect()) == list(range(40))
        files[one_load] = len(list(Path(version.path).glob("year=2025/*.parquet")))
    assert files == {True: 4, False: 1}
