"""The operators bound to the tables of a data folder, one ``(spark, data_dir) -> DataFrame`` function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (benchmark_overlap, byte_bpe, exact_dedup, line_dedup, near_copies, quality, repeated_bytes, sentence_spans,
                        similar_vectors, source_mix, token_alignment, toxicity)
from strata.sources.tables import read_input


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_dedup.exact_copies(read_input(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents have them too, and a digest of what is left."""
    kept = line_dedup.drop_shared_lines(read_input(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentences each document loses because an earlier place has them in the same run."""
    kept = sentence_spans.drop_repeated_spans(read_input(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_sentences", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = source_mix.mix_decisions(read_input(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids each text encodes to, with digests of the ids and of the bytes they decode to."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, decoded="decoded")
    return encoded.select("doc_id", byte_bpe.n_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which of them stays."""
    return near_copies.near_copies(read_input(spark, data_dir, "documents"))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many embeddings each links with, and which one of each group stays."""
    return similar_vectors.similar_vectors(read_input(spark, data_dir, "embeddings"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels, chosen by id, is held out from training."""
    docs, labels = read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")

    def held_out(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))

    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, by its text and its source, and whether it stays."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = quality.judge(docs, quality.fit(docs, read_input(spark, data_dir, "labels")))
    return judged.select("row.doc_id", "score", "site_share", (F.coalesce("score", F.lit(1.0)) >= 0.5).alias("kept"))


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes each document loses because an earlier one has them too, and a digest of what is left."""
    kept = repeated_bytes.drop_repeated_bytes(read_input(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of the items' ids."""
    found = benchmark_overlap.benchmark_overlap(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    items = F.array_sort(F.col("items").cast("array<string>"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, weighed by how often they do so in all documents."""
    aligned = token_alignment.align_texts(read_input(spark, data_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    weighed = token_alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
