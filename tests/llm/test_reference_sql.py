"""Each job whose result SQL can state returns the same rows as that SQL."""

import os
from importlib import resources

import duckdb
import pytest

from strata.llm import jobs
from tests.conftest import data_dir
from tests.oracle_compare import compare

SQL = {f.name[:-4]: f.read_text(encoding="utf-8") for f in resources.files("strata.llm").joinpath("sql").iterdir()}


def tables(folder):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", ["exact_copies", "shared_lines", "benchmark_overlap"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip(f"no folder {folder}")
    found = getattr(jobs, f"{name}_job")(spark, data_dir(folder))
    assert compare(found, tables(data_dir(folder)), SQL[name]) is None


def test_mix_counts_words_like_sql(spark):
    found = jobs.source_mix_job(spark, data_dir("sf0.01")).select("doc_id", "size", "source_size")
    assert compare(found, tables(data_dir("sf0.01")), SQL["source_sizes"]) is None
