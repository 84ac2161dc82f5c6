"""YAML landing files: parsed on executors, typed by Spark.

Spark has no YAML reader, so each file's text is parsed by PyYAML inside
``mapInPandas``: one task handles a slice of the files, and nothing passes
through the driver.  The Python step is kept small — it only parses and
re-emits every record as JSON text, with all scalars kept exactly as
written (only ``null``/``~``/empty read as null; no yes/no, octal or date
reading).  Matching to the declared schema and all typing are Spark
expressions over that JSON.

A file is rejected whole when it is not valid YAML (``syntax``), when its
root is not a mapping holding the root key (``root_key``), or when any
mapping repeats a key (``repeated_field``) — a lost record dash silently
merges two records, and the repeated keys are how that shows.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numbers import read_integer, read_numeral
from strata.schemas import ITEM_FIELDS, ORDER_SCHEMA

PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("record", T.StringType()),
    T.StructField("nested", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("detail", T.StringType()),
])


def parse_yaml_batches(batches, root_key: str):
    """Per file: one row per list element under ``root_key`` as JSON text, or one reject row."""
    import json

    import pandas as pd
    import yaml

    base = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    null_tag = "tag:yaml.org,2002:null"

    class TextLoader(base):
        """Safe loading that keeps every scalar as its text; only null is resolved."""

        def construct_mapping(self, node, deep=False):
            seen = set()
            for key_node, _ in node.value:
                key = getattr(key_node, "value", None)
                if isinstance(key, str):
                    if key in seen:
                        self.repeated = key
                    seen.add(key)
            return super().construct_mapping(node, deep=deep)

    TextLoader.yaml_implicit_resolvers = {
        first: [(tag, rx) for tag, rx in resolvers if tag == null_tag]
        for first, resolvers in base.yaml_implicit_resolvers.items()
    }
    TextLoader.yaml_implicit_resolvers = {k: v for k, v in TextLoader.yaml_implicit_resolvers.items() if v}

    def load(text):
        loader = TextLoader(text)
        loader.repeated = None
        try:
            return loader.get_single_data(), loader.repeated
        finally:
            loader.dispose()

    for pdf in batches:
        out = {"file_name": [], "position": [], "record": [], "nested": [], "reason": [], "detail": []}

        def emit(name, pos, record, reason, detail=None, nested=None):
            out["file_name"].append(name)
            out["position"].append(pos)
            out["record"].append(record)
            out["nested"].append(nested)
            out["reason"].append(reason)
            out["detail"].append(detail)

        def nested_fields(rec):
            """Names of fields holding a list or mapping, items' element fields as ``items.<place>.<name>``."""
            if not isinstance(rec, dict):
                return []
            found = [k for k, v in rec.items() if isinstance(v, (list, dict)) and k != "items"]
            if "items" in rec and rec["items"] is not None and not isinstance(rec["items"], list):
                found.append("items")
            for at, element in enumerate(rec.get("items") or [] if isinstance(rec.get("items"), list) else []):
                if isinstance(element, dict):
                    found += [f"items.{at}.{k}" for k, v in element.items() if isinstance(v, (list, dict))]
            return ",".join(sorted(set(str(k) for k in found)))

        for name, text in zip(pdf["file_name"], pdf["content"]):
            try:
                doc, repeated = load(text if text is not None else "")
            except yaml.YAMLError as exc:
                emit(name, None, text, "syntax", str(exc).splitlines()[0])
                continue
            if not isinstance(doc, dict) or root_key not in doc:
                emit(name, None, text, "root_key", None)
                continue
            records = doc[root_key]
            if records is not None and not isinstance(records, list):
                emit(name, None, text, "root_key", "root key does not hold a list")
                continue
            if repeated is not None:
                emit(name, None, text, "repeated_field", repeated)
                continue
            for pos, rec in enumerate(records or [], start=1):
                emit(name, pos, json.dumps(rec, ensure_ascii=False, default=str), None,
                     nested=nested_fields(rec))
        yield pd.DataFrame({k: pd.Series(v, dtype=object) for k, v in out.items()},
                           columns=list(PARSED_SCHEMA.fieldNames()))


# Executors run the parser without needing this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def parse_yaml_files(files: DataFrame, root_key: str = "orders", parallelism: int | None = None) -> DataFrame:
    """Rows ``(file_name, position, record, reason, detail)`` from ``(file_name, content)`` rows.

    Accepted files give one row per record with its JSON text; a rejected file
    gives one row with the reason and its raw text in ``record``.  Files are spread over tasks by name first,
    because a Parquet slice can hold many large files in one row group: to as
    many as a shuffle has, or as there are cores if those are more.
    """
    session = files.sparkSession
    n = parallelism or max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    spread = files.select("file_name", "content").repartition(n, "file_name")
    return spread.mapInPandas(lambda it: parse_yaml_batches(it, root_key), PARSED_SCHEMA)


def _text_map(record: Column) -> Column:
    return F.from_json(record, T.MapType(T.StringType(), T.StringType()))


def _typed(dtype: T.DataType, raw: Column) -> Column:
    if isinstance(dtype, T.LongType):
        return read_integer(raw)
    if isinstance(dtype, T.DoubleType):
        return read_numeral(raw)
    return raw


_TEXT_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def conform_records(parsed: DataFrame, schema: T.StructType = ORDER_SCHEMA, with_report: bool = False) -> DataFrame:
    """Fit parsed records to the declared order schema.

    Fields match by exact name; an absent field is null, an undeclared one
    dropped; a value that fits no type (text that is no number, a list where
    text belongs) is null.  With ``with_report`` the sorted, comma-joined
    names of dropped (``extra_fields``) and unfitting (``mistyped_fields``)
    fields are added; item fields are reported as ``items.<name>``.
    """
    declared = [f.name for f in schema.fields]
    m = _text_map(F.col("record"))
    nested = F.when(F.coalesce(F.col("nested"), F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("nested"), ","))
    staged = parsed.select("file_name", "position", m.alias("_m"), nested.alias("_nested"))
    elements = F.from_json(F.col("_m")["items"], _TEXT_MAPS)
    cols, mistyped = [], []
    for f in schema.fields:
        raw = F.col("_m")[f.name]
        is_nested = F.array_contains(F.col("_nested"), f.name)
        if f.name == "items":
            value = F.when(~is_nested, F.transform(elements, lambda e, at: F.struct(*[
                F.when(~F.array_contains(F.col("_nested"), F.concat(F.lit("items."), at, F.lit("." + k))), e[k]).alias(k)
                for k in ITEM_FIELDS])))
        else:
            value = F.when(~is_nested, _typed(f.dataType, raw))
        cols.append(value.alias(f.name))
        mistyped.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f.name)))
    if not with_report:
        return staged.select("file_name", "position", *cols)
    keys = F.map_keys(F.col("_m"))
    extra_top = F.filter(keys, lambda k: ~k.isin(*declared))
    item_keys = F.flatten(F.transform(F.coalesce(elements, F.array().cast(_TEXT_MAPS)), lambda e: F.map_keys(e)))
    extra_items = F.transform(F.filter(item_keys, lambda k: ~k.isin(*ITEM_FIELDS)),
                              lambda k: F.concat(F.lit("items."), k))
    extra = F.array_sort(F.array_distinct(F.concat(extra_top, extra_items)))
    unfitting = F.transform("_nested", lambda k: F.regexp_replace(k, r"^items\.\d+\.", "items."))
    item_bad = F.filter(unfitting, lambda k: k.isin(*["items." + name for name in ITEM_FIELDS]))
    bad = F.array_sort(F.array_distinct(F.concat(F.filter(F.array(*mistyped), lambda x: x.isNotNull()), item_bad)))
    return staged.select(
        "file_name", "position", *cols,
        F.when(F.size(extra) > 0, F.array_join(extra, ",")).alias("extra_fields"),
        F.when(F.size(bad) > 0, F.array_join(bad, ",")).alias("mistyped_fields"),
    )


def read_yaml_records(files: DataFrame, root_key: str = "orders", schema: T.StructType = ORDER_SCHEMA,
                      parsed: DataFrame | None = None) -> DataFrame:
    """One typed row per record of every accepted file, with ``file_name`` and ``position``.

    ``parsed`` may pass in the output of ``parse_yaml_files`` already computed for these files.
    """
    parsed = parse_yaml_files(files, root_key) if parsed is None else parsed
    return conform_records(parsed.where(F.col("reason").isNull()), schema)


def yaml_rejects(files: DataFrame, root_key: str = "orders", parsed: DataFrame | None = None) -> DataFrame:
    """One row per rejected file: ``file_name``, ``reason``, ``detail`` and its unchanged ``raw_text``."""
    parsed = parse_yaml_files(files, root_key) if parsed is None else parsed
    rejected = parsed.where(F.col("reason").isNotNull())
    return rejected.select("file_name", "reason", "detail", F.col("record").alias("raw_text"))
