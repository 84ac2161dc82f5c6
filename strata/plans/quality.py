"""Data-quality and history reports over the load history and the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import (DATE_FORMAT, DATE_PATTERN, TIMESTAMP_FORMAT, TIMESTAMP_PATTERN, session_to_utc,
                                    valid_timestamp)
from strata.functions.numbers import read_integral, read_loose_decimal
from strata.functions.text import blank_to_null, email_key, status_key
from strata.operators.relational import dedupe_latest, product_key

# ---------------------------------------------------------------- matching problems


def orphan_order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines matching no product: 'null' id, 'unreadable' text, or an 'unknown' number."""
    keyed = items.select("code_order_id", "item_pos", "product_id", product_key("product_id").alias("_k"))
    catalogue = products.select(F.col("code_product_id").alias("_k")).distinct()
    unknown = keyed.where(F.col("_k").isNotNull()).join(catalogue, "_k", "left_anti").withColumn(
        "reason", F.lit("unknown"))
    unread = keyed.where(F.col("_k").isNull()).withColumn(
        "reason", F.when(F.col("product_id").isNull(), "null").otherwise("unreadable"))
    return unknown.unionByName(unread).select("code_order_id", "item_pos", "product_id", "reason")


def orders_without_customer(orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    known = customer_history.select(F.col("id").alias("code_customer_id")).distinct()
    unknown = orders.where(F.col("code_customer_id").isNotNull()).join(known, "code_customer_id", "left_anti")
    nulls = orders.where(F.col("code_customer_id").isNull())
    return (unknown.select("code_order_id", "code_customer_id", F.lit("unknown").alias("reason"))
            .unionByName(nulls.select("code_order_id", "code_customer_id", F.lit("null").alias("reason"))))


def customers_without_orders(latest_customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.where(F.col("code_customer_id").isNotNull()).select(
        F.col("code_customer_id").alias("id")).distinct()
    return latest_customers.join(buyers, "id", "left_anti").select("id", "email", "created_at")


def _shared(latest_customers: DataFrame, key: Column, name: str) -> DataFrame:
    keyed = latest_customers.select("id", key.alias(name)).where(F.col(name).isNotNull()).distinct()
    grouped = keyed.groupBy(name).agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("customers") >= 2)


def shared_taxvat(latest_customers: DataFrame) -> DataFrame:
    return _shared(latest_customers, blank_to_null("taxvat"), "taxvat")


def email_duplicates(latest_customers: DataFrame) -> DataFrame:
    return _shared(latest_customers, email_key("email"), "email_key")


# ---------------------------------------------------------------- line values

def coerce_numeric(items: DataFrame) -> DataFrame:
    fields = ("base_price", "qty_ordered", "qty_invoiced", "qty_canceled")
    read = {f: read_loose_decimal(f) for f in fields}
    bad = sum((F.when(F.col(f).isNotNull() & read[f].isNull(), 1).otherwise(0) for f in fields), F.lit(0))
    return items.select("code_order_id", "item_pos", *[read[f].alias(f) for f in fields],
                        bad.cast("int").alias("bad_fields"))


def without_letters(value: Column) -> tuple[Column, Column]:
    """An id's text without any letter, and that text read as a number."""
    stripped = F.regexp_replace(value, r"\p{L}", "")
    return stripped, read_integral(stripped)


def clean_identifier(items: DataFrame, column: str = "product_id") -> DataFrame:
    """Ids with every letter removed and read as a number; ``flagged`` when a letter was removed."""
    stripped, cleaned = without_letters(F.col(column))
    rows = items.where(F.col(column).isNotNull())
    return rows.select("code_order_id", "item_pos", column, cleaned.alias("cleaned_id"),
                       (stripped != F.col(column)).alias("flagged"))


# ---------------------------------------------------------------- date quality

def date_kinds(value: Column, form: str, ceiling: Column) -> Column:
    """The first problem kind of a date text, or null when it is fine (or null)."""
    if form == "timestamp":
        pattern, parsed = TIMESTAMP_PATTERN, session_to_utc(F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT)))
    else:
        pattern = DATE_PATTERN
        parsed = session_to_utc(F.try_to_timestamp(value, F.lit(DATE_FORMAT)))
    return (F.when(value.isNull(), F.lit(None))
             .when(F.trim(value) == "", "empty")
             .when(~value.rlike(pattern), "malformed")
             .when(parsed.isNull(), "impossible")
             .when(parsed > ceiling, "future")
             .when(parsed < session_to_utc(F.lit("1900-01-01 00:00:00").cast("timestamp")), "before_1900"))


def invalid_date_report(order_history: DataFrame, customer_history: DataFrame) -> DataFrame:
    parts = []
    for table_name, df, columns in (
            ("order_feed", order_history, (("date_create", "timestamp"), ("date_delivered", "timestamp"),
                                           ("date_update", "timestamp"))),
            ("customer_feed", customer_history, (("created_at", "timestamp"), ("updated_at", "timestamp"),
                                                 ("dob", "date")))):
        ceiling = df.agg(F.unix_micros(F.max("datalog"))).first()[0]
        ceiling_col = F.timestamp_micros(F.lit(ceiling))
        for column_name, form in columns:
            kind = date_kinds(F.col(column_name), form, ceiling_col)
            parts.append(df.select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                                   F.col(column_name).isNull().alias("_null"), kind.alias("_kind")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    kinds = ("empty", "malformed", "impossible", "future", "before_1900")
    return rows.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("values"), F.count(F.when(F.col("_null"), 1)).alias("nulls"),
        *[F.count(F.when(F.col("_kind") == k, 1)).alias(k) for k in kinds])


# ---------------------------------------------------------------- profiles of the load history

def column_profile(df: DataFrame, skip=("items",)) -> DataFrame:
    """Per top-level scalar column: rows, nulls, blank text (text columns only) and distinct values.

    Columns are unpivoted to ``(column, value-as-text)`` so distinct values
    are counted by one two-level aggregation rather than one per column.
    """
    cols = [f for f in df.schema.fields if f.name not in skip and not isinstance(
        f.dataType, (T.ArrayType, T.StructType, T.MapType))]

    def as_text(f):
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            return F.unix_micros(c).cast("string")
        return c.cast("string")

    cells = df.select(F.explode(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), as_text(f).alias("value"),
        F.lit(isinstance(f.dataType, T.StringType)).alias("is_text")) for f in cols])).alias("c")).select("c.*")
    per_value = cells.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.when(F.first("is_text"), F.coalesce(F.sum(F.when(F.trim("value") == "", F.col("n"))), F.lit(0))).alias(
            "blanks"),
        F.count("value").alias("distinct_values")).select(
        "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"), F.col("blanks").cast("bigint"),
        F.col("distinct_values").cast("bigint"))


def duplicate_load_report(order_history: DataFrame, customer_history: DataFrame) -> DataFrame:
    out = None
    for table_name, df, key in (("order_feed", order_history, "code_order_id"), ("customer_feed", customer_history, "id")):
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = copies.groupBy("source_file").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        keys = df.groupBy("source_file").agg(F.count_distinct(key).alias("keys"))
        part = per_file.join(keys, "source_file").select(
            F.lit(table_name).alias("table_name"), "source_file", F.col("rows").cast("bigint"), "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("copies"), "keys")
        out = part if out is None else out.unionByName(part)
    return out


def load_audit(order_history: DataFrame) -> DataFrame:
    keyed = order_history.select("datalog", "code_order_id", "source_file")
    first_seen = keyed.where(F.col("code_order_id").isNotNull()).groupBy("code_order_id").agg(
        F.min("datalog").alias("_first"))
    pairs = keyed.where(F.col("code_order_id").isNotNull()).select("datalog", "code_order_id").distinct()
    flagged = pairs.join(first_seen, "code_order_id").groupBy("datalog").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("datalog") == F.col("_first"), 1)).alias("new_orders"))
    per_load = keyed.groupBy("datalog").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("code_order_id").isNull(), 1)).alias("null_keys"),
        F.count_distinct("source_file").alias("files"))
    out = per_load.join(flagged, "datalog", "left")
    return out.select("datalog", "rows", F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("new_orders", F.lit(0)).alias("new_orders"),
                      (F.coalesce("orders", F.lit(0)) - F.coalesce("new_orders", F.lit(0))).alias("updated_orders"),
                      "null_keys", "files")


def _versions(order_history: DataFrame) -> DataFrame:
    """Order versions with non-null id, one row per distinct (id, load, update text, status)."""
    return order_history.where(F.col("code_order_id").isNotNull()).select(
        "code_order_id", "datalog", "date_update", "status").distinct()


def order_status_changes(order_history: DataFrame) -> DataFrame:
    v = _versions(order_history).withColumn("status", status_key("status"))
    w = Window.partitionBy("code_order_id").orderBy(F.col("datalog").asc(), F.col("date_update").asc_nulls_first())
    moves = v.withColumn("from_status", F.lag("status").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    moves = moves.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("status")))
    return moves.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("code_order_id").alias("orders"))


def late_loaded_orders(order_history: DataFrame) -> DataFrame:
    v = _versions(order_history).where(valid_timestamp("date_update").isNotNull())
    w = (Window.partitionBy("code_order_id").orderBy(F.unix_micros("datalog"))
         .rangeBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("newest_earlier", F.max("date_update").over(w))
    late = v.where(F.col("newest_earlier") > F.col("date_update"))
    delay = F.floor((F.unix_micros("datalog") - F.unix_micros(valid_timestamp("date_update"))) / 86_400_000_000)
    return late.select("code_order_id", "datalog", "date_update", "status", "newest_earlier",
                       delay.cast("int").alias("delay_days"))


def customer_versions_scd2(customer_history: DataFrame) -> DataFrame:
    per_load = dedupe_latest(customer_history.drop("source_file"), ["id", "datalog"], ["updated_at"],
                             drop_null_keys=True)
    w = Window.partitionBy("id").orderBy("datalog")
    out = per_load.withColumn("valid_to", F.lead("datalog").over(w))
    return out.select("id", F.col("datalog").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), "email", "taxvat", "updated_at",
                      F.coalesce(F.size("addresses"), F.lit(0)).cast("int").alias("addresses"))


def identity_links(latest_customers: DataFrame) -> DataFrame:
    """``(id, link)`` pairs: a customer's e-mail key and tax id as shared link values."""
    email = latest_customers.select("id", F.concat(F.lit("e:"), email_key("email")).alias("link"))
    tax = latest_customers.select("id", F.concat(F.lit("t:"), blank_to_null("taxvat")).alias("link"))
    return email.unionByName(tax).where(F.col("link").isNotNull()).distinct()


# Accented letters and the plain letters they fold to, for matching names typed with or without accents.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüýÿçñ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuyycn"


def fold_text(c) -> Column:
    """Lower-cased, trimmed text with accents folded to plain letters."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.lower(F.trim(c)), ACCENTED, UNACCENTED)


def fuzzy_identity_links(latest_customers: DataFrame) -> DataFrame:
    """``(id, link)`` pairs whose shared values suggest two records are one person.

    Each record yields up to three keys, all tied to the birth date: the
    accent-folded full name (accents, case), the phonetic codes of first and
    last name (typos that keep the sound), and the e-mail's local part with
    digits and punctuation removed (a changed provider or number).  Records
    without a birth date or a name give no key.
    """
    first, last = fold_text("firstname"), fold_text("lastname")
    dob = F.col("dob")
    local = F.regexp_replace(F.split(fold_text("email"), "@").getItem(0), r"[^a-z]", "")
    named = (first != "") & (last != "") & dob.isNotNull()
    keys = [
        F.when(named, F.concat_ws("|", F.lit("n"), first, last, dob)),
        F.when(named, F.concat_ws("|", F.lit("s"), F.soundex(first), F.soundex(last), dob)),
        F.when(dob.isNotNull() & (F.length(local) >= 4), F.concat_ws("|", F.lit("e"), local, dob)),
    ]
    return latest_customers.select("id", F.explode(F.array(*keys)).alias("link")).where(
        F.col("link").isNotNull()).distinct()
