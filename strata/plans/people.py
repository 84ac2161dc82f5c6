"""Which customer records are one person, although their details were typed in anew.

Two records match if they share an e-mail, a tax id or a birth date and both
of their names differ by one slip at most.  To compare few records, each is
filed under its shared values together with every form of its last name that
lacks at most one character: names one slip apart have such a form in common.
Values that come with one name only are not filed.
Records with the same names and value are compared once, not each with each.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import blank_to_null, email_key
from strata.operators.graph import linked_components
from strata.session import materialize

DETAILS = ("email", "taxvat", "dob")


def without_accents(name: Column) -> Column:
    """Text without combining marks after canonical decomposition, which Spark has no function for."""
    @F.pandas_udf("string")
    def strip(names: pd.Series) -> pd.Series:
        return names.map(lambda text: "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)),
                         na_action="ignore")

    return strip(name)


def near_names(a: Column, b: Column) -> Column:
    """Whether at most one character was added, left out or replaced, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (F.levenshtein(a, b, 1) >= 0) | ((F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped)


def _shortened(name: Column) -> Column:
    """The name, and the name without each of its characters."""
    forms = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), forms))


def comparable(groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` (different names for each value) whose value has other names too."""
    shared = groups.groupBy("value").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    return groups.join(shared.select("value"), "value", "left_semi")


def same_person_links(records: DataFrame) -> DataFrame:
    """``(a, b)`` pairs of ids that connect all matching records; ``records`` have names, e-mail, tax id and birth date."""
    shared = F.array(
        F.concat(F.lit("e:"), email_key("email")),
        F.concat(F.lit("t:"), blank_to_null(F.regexp_replace(F.trim("taxvat"), "^0+", ""))),
        F.concat(F.lit("d:"), F.when(F.col("dob") != "", F.col("dob"))))
    named = records.select("id", without_accents(F.lower(F.trim("firstname"))).alias("first"),
                           without_accents(F.lower(F.trim("lastname"))).alias("last"), F.explode(F.array_compact(shared)).alias("value"))
    named = materialize(named.where((F.col("first") != "") & (F.col("last") != "")))
    # One record stands for all with the same names and value.
    groups = materialize(named.groupBy("value", "first", "last").agg(F.min("id").alias("a")))
    equal = named.join(groups, ["value", "first", "last"]).select("a", F.col("id").alias("b"))
    filed = comparable(groups).select("*", F.explode(_shortened(F.col("last"))).alias("form"))
    other = filed.select("value", "form", F.col("a").alias("b"), F.col("first").alias("first_b"), F.col("last").alias("last_b"))
    near = filed.join(other, ["value", "form"]).where(
        (F.col("a") < F.col("b")) & near_names(F.col("first"), F.col("first_b")) & near_names(F.col("last"), F.col("last_b")))
    return equal.where("a < b").unionByName(near.select("a", "b")).distinct()


def unified_people(records: DataFrame) -> DataFrame:
    """One row per person: ``person_id``, all ``ids``, and the newest e-mail, tax id and birth date that isn't blank.

    ``records`` have one row per id, with their load time in ``datalog``.
    """
    records = materialize(records.select("id", "firstname", "lastname", *DETAILS, "datalog"))
    found = linked_components(same_person_links(records), "a", "b")
    people = records.join(found, F.col("id") == F.col("node"), "left").withColumn("person_id", F.coalesce("component", "id"))

    def newest(detail: str) -> Column:
        known = F.when(F.trim(detail) != "", F.struct((-F.unix_micros("datalog")).alias("age"), "id", F.col(detail).alias("value")))
        return F.min(known)["value"].alias(detail)

    return people.groupBy("person_id").agg(F.sort_array(F.collect_list("id")).alias("ids"), *map(newest, DETAILS))
