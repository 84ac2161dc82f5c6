"""Weight rules: each size text against the grams it must give, and the rule that decides it."""

import pytest
from pyspark.sql import functions as F

from strata.functions.weight import clean_size, weight_in_grams, weight_rule

CASES = [
    ("1kg", 1000.0, "kg"), ("1,5kg", 1500.0, "kg"), ("2 KG", 2000.0, "kg"), ("500mg", 0.5, "mg"),
    ("500MG", 0.0, "plain"), ("60caps", 60.0, "caps"), ("30gcaps", 30.0, "caps"), ("60caps 500mg", 0.0, "mg"),
    ("400g", 400.0, "plain"), ("400gr", 400.0, "plain"), ("400G", 0.0, "plain"), ("250", 250.0, "plain"),
    ("200ml", 0.0, "plain"), ("1.000,5g", 0.0, "plain"), ("1|2g", 12.0, "plain"), (None, 0.0, "null"),
    ("200g ", 200.0, "plain"), ("", 0.0, "plain"), ("-5g", -5.0, "plain"), (".5kg", 500.0, "kg"),
]


@pytest.fixture(scope="module")
def weighed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, size string")
    rows = df.select("i", weight_in_grams("size").alias("g"), weight_rule("size").alias("rule"),
                     clean_size("size").alias("clean")).orderBy("i").collect()
    return rows


@pytest.mark.parametrize("i", range(len(CASES)))
def test_weight_vector(weighed, i):
    size, grams, rule = CASES[i]
    row = weighed[i]
    assert row["g"] == pytest.approx(grams)
    assert row["rule"] == rule
    assert row["clean"] == (None if size is None else size.replace(",", "."))


def test_rules_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1kg",)], "size string").select(weight_in_grams(F.col("size")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
