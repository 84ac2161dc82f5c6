"""Find passages of benchmark items in documents, word for word.

A window is ``window`` words of an item in a row, or a whole shorter item.
A document that has a window has all of its shingles, so looking for one is
enough: the one that is rarest in all documents.  A window with a shingle
that no document has is out at once.  Where a document has a window's rarest
shingle, the window can only begin at one place; if it fits between the
document's ends there, all of its words are compared.

Texts aren't moved to find shingles.  The benchmark's shingles are joined
like any table: Spark sends them to all tasks while they are small and
shuffles hashes and places when they aren't.

Edge cases: words are runs of digits, letters and all characters beyond
ASCII, with A-Z lower-cased; null and empty texts have none and hold
nothing; items with equal ids count as one, an item without an id marks
words but isn't listed; rows with equal id and text have equal results; other
columns are left out, whatever their names; with an empty benchmark no
document is hit, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text_columns import ascii_lower, whole
from strata.session import materialize

#: What separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a shingle; a shorter window has one shingle, all of its words.
SHINGLE = 3


def words(text: Column) -> Column:
    """The lower-case words of a text, in order."""
    return F.filter(F.split(ascii_lower(whole(text)), BETWEEN_WORDS), lambda word: word != "")


def _shingles(of: str, places: Column, n: int) -> Column:
    """The hash of the ``n`` words from each place on."""
    return F.transform(places, lambda at: F.xxhash64(F.lit(n), *(F.get(of, at + i) for i in range(n))))


def _places(count: Column) -> Column:
    """0 up to ``count`` - 1; nothing for a count below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _with(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """``docs`` with what ``facts`` says of the document with the same id and text, if anything."""
    facts = facts.withColumnsRenamed({"doc_id": "same_id", "text_hash": "same_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("text_hash") == F.col("same_hash"))
    return docs.join(facts, same, "left").drop("same_id", "same_hash")


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10) -> DataFrame:
    """``window, item_id``: the words of every different window of every item."""
    items = benchmark.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = _places(F.greatest(F.size("words") - window + 1, F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at + 1, window)))
                        .alias("window")).select("window", "item_id").distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """``window_id, window, at, shingle`` for each shingle of each window."""
    own = _shingles("window", _places(F.size("window") - SHINGLE + 1), SHINGLE)
    for n in range(1, SHINGLE):
        own = F.when(F.size("window") == n, _shingles("window", _places(F.lit(1)), n)).otherwise(own)
    return windows.select("window_id", "window", F.posexplode(own).alias("at", "shingle"))


def _candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document, the places where a window must begin if the document has it."""
    shingles = materialize(_window_shingles(windows))
    # One number for each length of shingle, SHINGLE at most.
    lengths = sorted(r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect())
    if not lengths:
        lengths = [SHINGLE]
    split = docs.select("doc_id", "text_hash", words(F.col("text")).alias("words"))
    hashes = F.concat(*(_shingles("words", _places(F.size("words")), n) for n in lengths))
    placed = split.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.posexplode(hashes).alias("place", "shingle"))
    found = materialize(placed.join(shingles.select("shingle").distinct(), "shingle").select(
        "doc_id", "text_hash", "n_words", (F.col("place") % F.col("n_words")).alias("place"), "shingle"))
    often = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))
    rarest = shingles.join(often, "shingle", "left").groupBy("window_id").agg(
        F.first("window").alias("window"),
        F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "at", "shingle")).alias("rarest"))
    rarest = rarest.where("rarest.often > 0").select("window_id", "window", "rarest.at", "rarest.shingle")
    first = F.col("place") - F.col("at")
    fitting = found.join(rarest, "shingle").where((first >= 0) & (first + F.size("window") <= F.col("n_words")))
    return fitting.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(first.alias("first"), "window_id", "window")).alias("maybe"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_words, hits, items``.

    ``hits`` lists the numbers of all words inside an occurring window, from
    0; ``items`` the ids of the items whose windows occur, in order.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    owned = materialize(item_windows(benchmark, item_id, item_text, window))
    windows = materialize(owned.select("window").distinct().withColumn("window_id", F.monotonically_increasing_id()))
    judged = _with(docs, _candidates(docs, windows)).select("doc_id", "text_hash", words(F.col("text")).alias("words"), "maybe")
    occurring = F.filter("maybe", lambda one: F.slice("words", one["first"] + 1, F.size(one["window"])) == one["window"])
    judged = materialize(judged.select("doc_id", "text_hash", F.size("words").alias("n_words"), occurring.alias("found")).select(
        "doc_id", "text_hash", "n_words", F.array_distinct("found.window_id").alias("windows"), F.array_distinct(F.flatten(
            F.transform("found", lambda one: F.sequence(one["first"], one["first"] + F.size(one["window"]) - 1)))).alias("hits")))
    owners = owned.join(windows, "window").select("window_id", "item_id")
    items = judged.select("doc_id", "text_hash", F.explode("windows").alias("window_id")).join(owners, "window_id").groupBy(
        "doc_id", "text_hash").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    nothing = F.array()
    return _with(judged, items).select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce(F.sort_array("hits"), nothing).alias("hits"),
        F.coalesce("items", nothing).alias("items"))


def without_overlap(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of the benchmark; rows without an id are judged together."""
    hit = benchmark_overlap(docs, benchmark, doc_id, **options).where(F.size("hits") > 0).select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"))  # so that no column is called like another
    return rows.join(hit, F.col(f"row.{doc_id}").eqNullSafe(F.col("doc_id")), "left_anti").select("row.*")
