"""Landing sources: YAML, JSON and delimited text, with odd inputs made up for the tests."""

from pyspark.sql import functions as F

from strata.sources.delimited import delimited_rejects, infer_column_types, read_delimited, read_typed
from strata.sources.json_records import json_rejects, read_json_records, read_open_records
from strata.sources.yaml_records import conform_records, parse_yaml_files, read_yaml_records, yaml_rejects

GOOD_YAML = """orders:
- code_customer_id: 010
  code_order_id: 100
  date_create: '2024-03-01 09:00:00'
  date_delivered: null
  date_update: 2024-03-02 09:00:00
  items:
  - base_price: '12,50'
    item_id: 1
    product_id: 7z
    qty_canceled: '0'
    qty_invoiced: NO
    qty_ordered: '2.0000'
  region_delivery: AA
  status: open
  val_ordered: 25
  val_paid: abc
  coupon: X1
- code_order_id: 101
  items: []
- code_order_id: 102
  items:
"""
REPEATED = """orders:
- code_customer_id: 1
  code_order_id: 5
  status: open
  code_customer_id: 2
  code_order_id: 6
"""
WRONG_ROOT = "order:\n- code_order_id: 1\n"
BROKEN = "orders:\n- code_order_id: 1\n  items: [\n"
EMPTY = "orders: []\n"


def _files(spark):
    rows = [("a.yaml", GOOD_YAML), ("b.yaml", REPEATED), ("c.yaml", WRONG_ROOT), ("d.yaml", BROKEN), ("e.yaml", EMPTY)]
    return spark.createDataFrame(rows, "file_name string, content string")


def test_yaml_keeps_scalars_as_written_and_types_in_spark(spark):
    rows = {r["position"]: r for r in read_yaml_records(_files(spark)).collect()}
    assert sorted(rows) == [1, 2, 3]
    first = rows[1]
    assert first["code_customer_id"] == 10  # '010' is decimal ten, not octal
    assert first["date_update"] == "2024-03-02 09:00:00"  # no date reading
    assert first["val_ordered"] == 25.0 and first["val_paid"] is None
    item = first["items"][0]
    assert item["qty_invoiced"] == "NO" and item["item_id"] == "1" and item["base_price"] == "12,50"
    assert rows[2]["items"] == [] and rows[3]["items"] is None


def test_yaml_rejects_whole_files_with_first_reason(spark):
    reasons = {r["file_name"]: r["reason"] for r in yaml_rejects(_files(spark)).collect()}
    assert reasons == {"b.yaml": "repeated_field", "c.yaml": "root_key", "d.yaml": "syntax"}
    raw = {r["file_name"]: r["raw_text"] for r in yaml_rejects(_files(spark)).collect()}
    assert raw["c.yaml"] == WRONG_ROOT


def test_conform_reports_extra_and_mistyped_fields(spark):
    parsed = parse_yaml_files(_files(spark)).where(F.col("reason").isNull())
    rows = {r["position"]: r for r in conform_records(parsed, with_report=True).collect()}
    assert rows[1]["extra_fields"] == "coupon"
    assert rows[1]["mistyped_fields"] == "val_paid"
    assert rows[2]["extra_fields"] is None and rows[2]["mistyped_fields"] is None


CUSTOMERS = '﻿{\r\n "customers": [\r\n  {"id": 1, "email": "inês@example.test", "lastname": "", "gender": "x",\r\n' \
            '   "addresses": [{"region_code": "AA", "default_shipping": true}], "taxvat": "0000000001"},\r\n' \
            '  {"id": 2, "extension_attributes": {"is_subscribed": false, "customer_child": []}}\r\n ]\r\n}'


def test_json_documents(spark):
    docs = spark.createDataFrame([("a.json", CUSTOMERS), ("b.json", '{"customers": [{"id": 1,}]}'),
                                  ("c.json", '{"clients": []}')], "file_name string, content string")
    rows = {r["id"]: r for r in read_json_records(docs).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["email"] == "inês@example.test" and rows[1]["lastname"] == ""
    assert rows[1]["gender"] is None and rows[1]["taxvat"] == "0000000001"
    assert rows[1]["addresses"][0]["region_code"] == "AA" and rows[1]["addresses"][0]["country"] is None
    assert rows[2]["extension_attributes"]["customer_child"] == []
    assert {r["file_name"]: r["reason"] for r in json_rejects(docs).collect()} == {"b.json": "syntax",
                                                                                  "c.json": "root_key"}


def _lines(spark):
    rows = [("f1", 1, "code_product_id¢product_name¢brand¢product_size¢list_price"),
            ("f1", 2, "1¢Tea¢Acme¢400g¢1,50"), ("f1", 3, "2¢Café¢¢1,5kg¢2.00"), ("f1", 4, "3,Juice¢Acme¢1L¢3"),
            ("f1", 5, "   "), ("f1", 6, "x¢Odd¢B¢¢"),
            ("f2", 1, "product_name¢code_product_id¢brand¢product_size¢list_price"), ("f2", 2, "Soap¢9¢C¢60caps¢4")]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_delimited_by_header_name(spark):
    rows = {(r["file_name"], r["line_no"]): r for r in read_delimited(_lines(spark)).collect()}
    assert set(rows) == {("f1", 2), ("f1", 3), ("f1", 6), ("f2", 2)}
    assert rows[("f1", 3)]["brand"] is None and rows[("f1", 3)]["product_name"] == "Café"
    assert rows[("f1", 6)]["code_product_id"] is None
    assert rows[("f2", 2)]["code_product_id"] == 9 and rows[("f2", 2)]["product_name"] == "Soap"
    rejects = delimited_rejects(_lines(spark)).collect()
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in rejects] == [("f1", 4, "field_count")]


def test_infer_types(spark):
    lines = _lines(spark).where(F.col("file_name") == "f1")
    types = {r["column_name"]: (r["inferred_type"], r["values"]) for r in infer_column_types(lines).collect()}
    assert types["code_product_id"] == ("string", 3)
    assert types["list_price"] == ("string", 2)
    assert types["brand"] == ("string", 2)


def test_documents_load_or_are_rejected_by_one_rule(spark):
    docs = {"good": '﻿{"customers": [{"id": 1}]}\r\n', "trailing": '{"customers": [{"id": 1}]} x', "two": '{"customers": []},{}',
            "quotes": "{'customers': []}", "empty": "", "list": "[1]", "open": '{"customers": [{"id": 1}', "other": '{"a": 1}',
            "null": '{"customers": null}', "mixed": '{"customers": [{"id": 2}, 7, null]}'}
    files = spark.createDataFrame(list(docs.items()), "file_name string, content string")
    rejected = {r["file_name"]: r["reason"] for r in json_rejects(files).collect()}
    assert rejected == {"trailing": "syntax", "two": "syntax", "quotes": "syntax", "empty": "syntax", "open": "syntax",
                        "list": "root_key", "other": "root_key"}
    rows = sorted((r["file_name"], r["position"], r["id"]) for r in read_json_records(files).collect())
    assert rows == [("good", 1, 1), ("mixed", 1, 2), ("mixed", 2, None), ("mixed", 3, None)]


def test_values_of_the_wrong_json_type_are_null(spark):
    text = ('{"customers": [{"id": "5", "email": 5, "firstname": "5", "gender": 1, "lastname": {"a": 1}, "addresses": '
            '[{"country": 7, "region_code": "SP", "default_billing": "true", "default_shipping": true}, null], '
            '"extension_attributes": {"customer_child": ["x", 3]}, "custom_attributes": []}]}')
    row = read_json_records(spark.createDataFrame([("f", text)], "file_name string, content string")).first()
    assert (row["id"], row["email"], row["firstname"], row["gender"], row["lastname"]) == (None, None, "5", 1, None)
    assert [a and tuple(a) for a in row["addresses"]] == [("SP", None, True, None), None]
    assert tuple(row["extension_attributes"]) == (None, ["x", None]) and row["custom_attributes"] == []


def test_unfitting_item_value_leaves_other_items_alone(spark):
    text = "orders:\n- items:\n  - {item_id: 1, product_id: [7]}\n  - {item_id: {a: 2}, product_id: 8}\n"
    parsed = parse_yaml_files(spark.createDataFrame([("f", text)], "file_name string, content string"))
    row = conform_records(parsed, with_report=True).first()
    assert [(i["item_id"], i["product_id"]) for i in row["items"]] == [("1", None), (None, "8")]
    assert row["mistyped_fields"] == "items.item_id,items.product_id"


def _catalogue(spark, **files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_every_column_gets_a_type_that_loses_no_value(spark):
    lines = _catalogue(spark, a=["n¢big¢huge¢price¢mixed¢text¢none", "1¢2147483648¢12345678901234567890¢12,50¢1¢ 7¢", "¢1¢2¢+3¢x¢07¢", ""],
                       b=["price¢n", "0.5¢-2", "1¢2¢3"])
    rows = read_typed(lines).orderBy("file_name", "line_no")
    assert dict(rows.dtypes) == {"file_name": "string", "line_no": "int", "n": "int", "big": "bigint", "huge": "double", "price": "double",
                                 "mixed": "string", "text": "string", "none": "string"}
    assert [tuple(r) for r in rows.select("n", "big", "huge", "price", "mixed", "text", "none").collect()] == [
        (1, 2147483648, 12345678901234567890.0, 12.5, "1", " 7", None), (None, 1, 2.0, 3.0, "x", "07", None),
        (-2, None, None, 0.5, None, None, None)]
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_column_types(lines).where("position < 5").collect()}
    assert kinds["huge"] == "double" and kinds["big"] == "bigint"


def test_open_records_become_columns(spark):
    text = ('{"customers": [{"id": 1, "more": [{"k": 1.50, "id": "é 2", "nested": {"x": [1e5, "7"]}}, null, 5, {"flag": true, "k": null}]},'
            ' {"id": "2", "more": []}, {"id": 3}, {"id": 4, "more": [{"a b": "say \\"9\\", 10"}]}, {"more": "text"}]}')
    rows = read_open_records(spark.createDataFrame([("f", text)], "file_name string, content string"), "more")
    assert rows.columns == ["file_name", "customer_pos", "id", "position", "a b", "flag", "more_id", "k", "nested"]
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [
        (1, 1, 1, None, None, "é 2", "1.50", '{"x":[1e5,"7"]}'), (1, 1, 2, *[None] * 5), (1, 1, 3, *[None] * 5),
        (1, 1, 4, None, "true", None, None, None), (4, 4, 1, 'say "9", 10', None, None, None, None)]
