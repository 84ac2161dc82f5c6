"""JSON landing documents: one row per element of the list under a root key.

Each document is a row of text (a byte-order mark and CRLF line ends are
fine).  Spark's own ``from_json`` both decides whether a document is usable
and reads it, by the same options: the whole text must be one JSON value.  A
value of the wrong JSON type is null for that field only, also where text is
declared and a number given.  A document that does not parse, or whose outer
object lacks the root key, yields no rows and is reported as a reject instead.

``read_open_records`` is for lists whose keys nobody has declared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import CUSTOMER_SCHEMA
from strata.session import materialize


def strip_bom(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "^\\x{FEFF}", "")


STRICT = {"allowSingleQuotes": "false"}


def document_status(text: Column, root_key: str) -> Column:
    """Null for a usable document, else 'syntax' or 'root_key'."""
    # Between brackets, text after the end of the document is an error or a second element.
    documents = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    keys = F.json_object_keys(text)
    return (F.when(F.coalesce(F.size(documents), F.lit(0)) != 1, F.lit("syntax"))
             .when(keys.isNull() | ~F.array_contains(keys, root_key), F.lit("root_key")))


def list_elements(text: Column, root_key: str) -> Column:
    """The elements of the list under ``root_key``, each as JSON text."""
    return F.from_json(text, T.StructType([T.StructField(root_key, T.ArrayType(T.StringType()))]), STRICT)[root_key]


def _any_text(dtype: T.DataType) -> T.DataType:
    """``dtype`` with text fields open to any value, as ``from_json`` would turn numbers into text."""
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_any_text(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _any_text(f.dataType)) for f in dtype.fields])
    return dtype


def _only_text(value: Column, dtype: T.DataType) -> Column:
    """``value``, read as ``_any_text(dtype)``, in its declared type: what was no text is null."""
    if isinstance(dtype, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda element: _only_text(element, dtype.elementType))
    if isinstance(dtype, T.StructType):
        fields = [_only_text(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def classify_documents(files: DataFrame, root_key: str = "customers") -> DataFrame:
    """``file_name``, the text without BOM, the raw content and the reject reason (null when usable)."""
    text = strip_bom("content")
    return files.select("file_name", text.alias("text"), F.col("content").alias("raw_text"),
                        document_status(text, root_key).alias("reason"))


def read_json_records(files: DataFrame, root_key: str = "customers",
                      schema: T.StructType = CUSTOMER_SCHEMA) -> DataFrame:
    """One row per list element of each usable document, with ``file_name`` and 1-based ``position``."""
    docs = classify_documents(files, root_key).where(F.col("reason").isNull())
    elements = docs.select("file_name", F.posexplode(list_elements(F.col("text"), root_key)).alias("_pos", "_text"))
    records = elements.select("file_name", (F.col("_pos") + 1).cast("int").alias("position"),
                              F.from_json("_text", _any_text(schema), STRICT).alias("_rec"))
    return records.select("file_name", "position",
                          *[_only_text(F.col("_rec")[f.name], f.dataType).alias(f.name) for f in schema.fields])


# Numbers are read as text behind this mark, so that 1.50 stays 1.50.  JSON text can hold it only as an escape.
_NUMBER_MARK = "\x00"
_UP_TO_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'


def _as_written(value: Column) -> Column:
    """Text of an open record's value: a marked number by itself, or those inside nested JSON text."""
    nested = F.regexp_replace(value, r'"\\u0000([0-9.eE+-]+)"', "$1")
    return F.when(value.startswith(_NUMBER_MARK), F.substr(value, F.lit(2))).otherwise(nested)


def read_open_records(files: DataFrame, field: str, root_key: str = "customers", key: str = "id") -> DataFrame:
    """One row per element of the list ``field`` in each record, one text column per key found in any element.

    ``file_name``, ``customer_pos`` (the record's place in its document),
    ``id`` and ``position`` (the element's place in the list) come first, then
    the keys by name; a key named like one of the four gets ``field_`` in
    front.  Text is kept as written, numbers with all their digits, nested
    values as JSON text.  The keys are found by a job over the whole input,
    which gives the driver one small row per column.
    """
    docs = classify_documents(files, root_key).where(F.col("reason").isNull())
    marked = F.regexp_replace("text", _UP_TO_NUMBER, f'$1"\\\\u0000$2"')
    text_map = T.MapType(T.StringType(), T.StringType())
    records = docs.select("file_name", F.posexplode(list_elements(marked, root_key)).alias("_pos", "_text")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("customer_pos"), F.from_json("_text", text_map).alias("_map"))
    number = F.col("_map")[key]
    elements = records.select(
        "file_name", "customer_pos", F.when(number.startswith(_NUMBER_MARK), F.substr(number, F.lit(2))).try_cast("bigint").alias("id"),
        F.posexplode(F.from_json(F.col("_map")[field], "array<string>")).alias("_pos", "_text"))
    elements = materialize(elements.select("file_name", "customer_pos", "id", (F.col("_pos") + 1).cast("int").alias("position"),
                                           F.from_json("_text", text_map).alias("_map")))
    found = [r[0] for r in elements.select(F.explode(F.map_keys("_map")).alias("key")).distinct().orderBy("key").collect()]
    fixed = ["file_name", "customer_pos", "id", "position"]
    return elements.select(*fixed, *[_as_written(F.col("_map")[k]).alias(f"{field}_{k}" if k in fixed else k) for k in found])


def json_rejects(files: DataFrame, root_key: str = "customers") -> DataFrame:
    """One row per unusable document: ``file_name``, ``reason`` and its unchanged ``raw_text``."""
    return classify_documents(files, root_key).where(F.col("reason").isNotNull()).select(
        "file_name", "reason", "raw_text")
