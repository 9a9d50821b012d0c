"""The text operators over stored tables, with their production parameters.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.llm import decontamination, fingerprints, line_dedup, mixing, passages, phrases, quality, quality_rules, simhash, toxicity
from variantlab.llm import token_counts as tokens
from variantlab.llm.common import fold
from variantlab.sources.tables import read_table


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = tokens.with_token_counts(read_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile fingerprints of every document and of an edited form of it."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def _judged(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, fitted without one fold in four."""
    labels = read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    return toxicity.train(docs, labels.where("toxic = 1"), toxicity.prior_of(labels, held_out), held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and which ones the classifier never saw."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(spark, docs, tables_dir)
    return _judged(docs, fold(docs["doc_id"], 4) == 2, toxicity.toxicity_score(spark, docs["text"], model))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and which ones the classifier never saw."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    known = labels.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, known)
    return _judged(docs, fold(docs["doc_id"], 5) == 0, quality.quality_score(spark, docs["text"], model))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, equal or one edit away."""
    return line_dedup.repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return decontamination.contaminated_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def passage_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most keep company."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether it passes."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality_rules.judged(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in columns))
