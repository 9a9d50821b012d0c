"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept, and its result is
written before the next one reads it:

1. toxicity: documents that the classifier rejects go,
2. lines: repeated lines go, the earliest stays,
3. near_duplicates: of each group of near-duplicates, one document stays,
4. benchmark: documents that hold test items go,
5. mix: documents are taken as often as their source's weight asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from variantlab.llm import decontamination, line_dedup, mixing, queries, simhash, toxicity
from variantlab.llm.common import written
from variantlab.sources.tables import read_table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = queries.toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity_score(spark, docs["text"], model) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
