"""A day's landing applied to the gold tables, and a refresh over mended landing files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.jobs import layer_jobs
from strata.jobs.daily_gold import LINES, ORDERS, DailyGold, landed_keys, split_rows
from strata.jobs.refresh import DEFAULT_RUN_TS, dataset_store
from strata.sinks.tables import TableStore
from tests.conftest import data_dir


def _rows(df):
    return Counter(r[0] for r in df.select(F.to_json(F.struct(*sorted(df.columns)))).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_days_landing_gives_the_tables_of_a_full_refresh(spark, scratch, monkeypatch, folder):
    folder, store = data_dir(folder), TableStore(spark, scratch + "/store")
    layer_jobs.full_refresh_job(spark, folder)
    full = {name: _rows(dataset_store(spark, folder).read(name)) for name in (LINES, ORDERS)}
    write = TableStore.write

    def stopping(self, name, df, *args, **kwargs):
        if name == ORDERS and kwargs["run_key"] != "history":
            raise RuntimeError("stop made up for the test")
        return write(self, name, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(RuntimeError, match="stop made up"):
        DailyGold(spark, folder, DEFAULT_RUN_TS, store).apply()
    monkeypatch.setattr(TableStore, "write", write)
    before = {name: _rows(store.read_version(store.commits(name, run_key="history")[0])) for name in (LINES, ORDERS)}
    for _ in range(2):
        counts = DailyGold(spark, folder, DEFAULT_RUN_TS, store).apply()
        for name, rows, added, removed in counts:
            after = _rows(store.read(name))
            assert after == full[name]
            assert (rows, added, removed) == (after.total(), (after - before[name]).total(), (before[name] - after).total())


def test_stored_rows_stay_where_they_are_for_a_small_landing(spark):
    rows = spark.createDataFrame([(1, 7), (2, 8), (3, None), (4, 9)], "code_order_id long, code_customer_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the landed keys' size were unknown
    try:
        orders, customers = rows.where("code_order_id = 1").select("code_order_id"), rows.where("code_customer_id = 8").select("code_customer_id")
        kept, gone = split_rows(rows, [landed_keys(orders), landed_keys(customers)])
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["code_order_id"] for r in kept.collect()) == [3, 4]
        assert sorted(r["code_order_id"] for r in gone.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
