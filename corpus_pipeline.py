"""The corpus pipeline: from raw documents to a mixed, clean corpus in token files.

Each stage takes the documents that the stage before it kept and decides on all of them. Stages are written to the
cluster's shared folder and read again, so that a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockscope.llm import mixing, quality_model, queries, similar_texts, templates, token_files
from blockscope.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality_model.fit_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return quality_model.keep_good_documents(docs, model)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return similar_texts.keep_one_per_class(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, also with other names or numbers."""
    return templates.remove_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square root of their size, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files; returns each document's ids as read from them."""
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, queries.tokenizer_file(), queries.END_OF_TEXT)
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the tokens of the final corpus."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
