"""Document quality from a classifier and from where a document was found.

A logistic classifier judges each text by itself, from shares of characters
and repeated words.  How good the documents of a site and of each path on it
are is estimated by hierarchical empirical Bayes: the mean of a group is
shrunk towards that of the group above it, the more so the fewer documents
it has, and how strongly is learned from the spread of all groups of that
level.  The site's posterior then takes the place of the global share of
good documents as the prior of each document.

All of it is grouped aggregation: a site that holds a third of all documents
is summed up in every task first.

Edge cases: null and blank texts are judged like any other, from shares of
0; null is a site of its own; repeated rows count as often as they occur;
without labelled documents of both kinds nothing is rejected and the score
is null; labels other than 0 and 1 are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from strata.session import materialize

#: Kinds of characters whose shares of a text are evidence.
CHARACTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|", "!?", "#$%&*@^~<>=_{}[]\\/+", ".,;:'\"()-", " \t\r\n")
#: The table of sites is sent to every task only below this measured count of rows.
BROADCAST_ROWS = 100_000
_KIND = np.full(256, len(CHARACTERS))
for _place, _characters in enumerate(CHARACTERS):
    _KIND[list(_characters.encode())] = _place


def text_evidence(text: str | None) -> list[float]:
    """Roots of the shares of each kind of character, of words that repeat the one before, and of different words."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(_KIND[data], minlength=len(CHARACTERS) + 1)[:-1] / max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    return [*np.sqrt(shares).tolist(), math.sqrt(sum(map(eq, words, words[1:])) / n), len(set(words)) / n, math.log1p(n)]


@F.pandas_udf(ArrayType(DoubleType()))
def evidence(texts: pd.Series) -> pd.Series:
    return texts.map(text_evidence, na_action=None)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), p))
    return F.log(p / (1 - p))


def group_posteriors(rows: DataFrame, levels: Sequence[str], good: str = "good") -> DataFrame:
    """``levels`` with ``posterior``, the expected share of good documents, for every group of the last level.

    ``good`` is each row's label or probability.
    """
    groups = materialize(rows.groupBy(*levels).agg(F.sum(good).alias("good"), F.count(F.lit(1)).alias("n")))
    total = groups.agg(F.sum("good"), F.sum("n")).first()
    share = (total[0] or 0.0) / (total[1] or 1)
    above = groups.select(*levels, "good", "n", F.lit(share).alias("posterior"))
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        own = above.groupBy(*keys).agg(F.sum("good").alias("g"), F.sum("n").alias("m"), F.first("posterior").alias("prior"))
        # The spread of the group means beyond what chance alone gives tells how much a group's mean is worth.
        mean, prior = F.col("g") / F.col("m"), F.col("prior")
        spread = own.agg(F.sum(F.col("m") * (mean - prior) ** 2 - prior * (1 - prior)), F.sum("m"),
                         F.sum(F.col("m") * prior * (1 - prior))).first()
        between = max((spread[0] or 0.0) / (spread[1] or 1), 1e-6)
        weight = max((spread[2] or 0.0) / (spread[1] or 1) / between - 1, 1.0)
        own = own.select(*[F.col(k).alias(f"of_{i}") for i, k in enumerate(keys)],
                         ((F.col("g") + weight * prior) / (F.col("m") + weight)).alias("shrunk"))
        same = [F.col(k).eqNullSafe(F.col(f"of_{i}")) for i, k in enumerate(keys)]
        above = above.join(own, same).select(*levels, "good", "n", F.col("shrunk").alias("posterior"))
    return materialize(above.select(*levels, "posterior", F.lit(share).alias("share")))


@dataclass
class QualityModel:
    """A text classifier, and the posterior share of good documents of each site and path."""

    classifier: LogisticRegressionModel | None
    sites: DataFrame | None
    levels: Sequence[str]


def _classified(rows: DataFrame, classifier: LogisticRegressionModel) -> DataFrame:
    """``rows`` with ``p``, the classifier's probability that a text is good, in place of ``evidence``."""
    judged = classifier.transform(rows.withColumn("features", array_to_vector("evidence")))
    return judged.withColumn("p", vector_to_array("probability")[1]).drop(
        "evidence", "features", "rawPrediction", "probability", "prediction")


def fit(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), doc_id: str = "doc_id",
        text: str = "text", quality: str = "quality") -> QualityModel:
    """Train on all labelled documents and sum up all documents by site (``levels[0]``) and path (the others)."""
    places = [f"level_{i}" for i in range(len(levels))]
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), evidence(text).alias("evidence"),
                                   *[F.col(level).alias(place) for level, place in zip(levels, places, strict=True)]))
    known = labels.where(F.col(quality).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id")).agg(
        F.max(quality).cast("double").alias("label"))
    marked = materialize(rows.join(known, "doc_id").select("label", array_to_vector("evidence").alias("features")))
    if marked.select("label").distinct().count() < 2:
        return QualityModel(None, None, levels)
    classifier = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(marked)
    judged = _classified(rows, classifier).join(known, "doc_id", "left").withColumn("good", F.coalesce("label", "p"))
    return QualityModel(classifier, group_posteriors(judged, places), levels)


def judge(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``(row, score, site_share)``: each row of ``docs`` as a struct and its probability of being good."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    if model.classifier is None:
        return docs.select(row, F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("site_share"))
    rows = _classified(docs.select(row, evidence(text).alias("evidence")), model.classifier)
    same = [F.col("row")[level].eqNullSafe(F.col(f"level_{i}")) for i, level in enumerate(model.levels)]
    shift = _log_odds(F.col("posterior")) - _log_odds(F.col("share"))
    odds = _log_odds(F.col("p")) + F.coalesce(shift, F.lit(0.0))
    # Otherwise the texts would be shuffled by site.
    sites = F.broadcast(model.sites) if model.sites.count() <= BROADCAST_ROWS else model.sites
    return rows.join(sites, same, "left").select(
        "row", (1 / (1 + F.exp(-odds))).alias("score"), F.col("posterior").alias("site_share"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` whose probability of being good is at least ``least``."""
    judged = judge(docs, fit(docs, labels, **options))
    return judged.where(F.coalesce("score", F.lit(1.0)) >= least).select("row.*")
