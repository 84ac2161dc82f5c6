"""Repairs of damaged landing text (the damaged samples are made up for the tests)."""

from pyspark.sql import functions as F

from strata.operators.repair import repair_delimiters, repair_json, repair_yaml


def _fix(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    fixed, kinds = fn(F.col("t"))
    return [(r["f"], r["k"]) for r in df.select(fixed.alias("f"), kinds.alias("k")).collect()]


def test_json_repairs(spark):
    texts = ['{"a": "x\\q", "b": "\\\\q"}', '{\n "b": 1\n "c": 2\n}', '{\n "c": "open,\n "d": 1\n}',
             '{"fine": "a\\nb"}']
    out = _fix(spark, repair_json, texts)
    assert out[0] == ('{"a": "xq", "b": "\\\\q"}', "backslash")
    assert out[1] == ('{\n "b": 1,\n "c": 2\n}', "comma")
    assert out[2] == ('{\n "c": "open",\n "d": 1\n}', "quote")
    assert out[3] == ('{"fine": "a\\nb"}', None)


def test_yaml_repairs(spark):
    texts = ["orders:\n- code_customer_id: 1\n  status open\n  items\n  - base_price: '1'\n",
             "orders:\n- code_customer_id: 1\n  code_order_id: 5\n  code_customer_id: 2\n  code_order_id: 6\n",
             "orders:\n- code_customer_id: 1\n  status: open\n"]
    out = _fix(spark, repair_yaml, texts)
    assert out[0] == ("orders:\n- code_customer_id: 1\n  status: open\n  items:\n  - base_price: '1'\n", "colon")
    assert out[1][0].count("- code_customer_id") == 2 and out[1][1] == "dash"
    assert out[2] == (texts[2], None)


def test_delimiter_repairs(spark):
    lines = spark.createDataFrame([("f", 1, "a¢b¢c"), ("f", 2, "7|tea¢400g"), ("f", 3, "7,tea¢400g"),
                                   ("f", 4, "7¢tea¢1,5kg"), ("f", 5, "7,tea¢1,5kg"), ("f", 6, "1¢2¢3¢4"), ("f", 7, "")],
                                  "file_name string, line_no int, line string")
    out = {r["line_no"]: (r["status"], r["repaired_line"]) for r in repair_delimiters(lines).collect()}
    assert out == {2: ("repaired", "7¢tea¢400g"), 3: ("repaired", "7¢tea¢400g"), 5: ("ambiguous", None),
                   6: ("too_many", None)}


def test_backslash_before_a_false_unicode_escape_is_deleted(spark):
    rows = spark.createDataFrame([(r'{"a": "C:\users \u00e9"}',)], "t string")
    assert rows.select(repair_json(F.col("t"))[0]).first()[0] == r'{"a": "C:users \u00e9"}'
