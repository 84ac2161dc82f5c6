"""Column expressions on text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"
#: A maximal run of other characters.
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, null read as empty."""
    return F.coalesce(text, F.lit(""))


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(whole(text), r"[\x20\x09-\x0D]+", " ")


def word_count(text: Column) -> Column:
    """How many words the text has, as a long."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() runs on bytes and changes A-Z alone where the text has no other letters than ASCII's.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, capitals, capitals.lower()))


def hashed(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a key, as columns ``h1`` and ``h2``: joined on instead of long texts."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")]
