"""Corpus jobs: each reads its tables below ``root`` and applies one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm import (divergence, infill, language_model, line_windows, mixing, packing, passages, quality_model,
                            samples, similar_texts, templates, text_rules, token_files, url_rules)
from blockscope.session import fresh_dir

#: Allowed and blocked sites; the longest rule that fits a URL decides.
SITE_RULES = (
    url_rules.site_rule("org/", "allow"), url_rules.site_rule("example.org/es/", "block"),
    url_rules.site_rule("example.org/en/1", "block"), url_rules.site_rule("com/fr/", "allow"),
    url_rules.site_rule("com/de/", "block"),
)

#: Closes every document in token files.
END_OF_TEXT = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality: ``doc_id, held_out, score, predicted``."""
    documents = table(spark, root, "documents")
    model = quality_model.fit_quality_model(documents, table(spark, root, "labels"))
    return quality_model.score_quality(documents, model).select(
        "doc_id", samples.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def write_and_read_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: ``doc_id, start, n_tokens, ids_crc32``."""
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(table(spark, root, "documents"), folder, tokenizer_file(), END_OF_TEXT)
    return token_files.digest_ids(token_files.read_token_files(spark, folder))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language: ``doc_id, held_out, lang_pred, score``."""
    documents = table(spark, root, "documents")
    network = language_model.fit_language_model(documents)
    return language_model.predict_language(documents, network).select(
        "doc_id", samples.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL: ``page_id, host, path, rule, verdict, glob``."""
    return url_rules.judge_urls(table(spark, root, "pages"), (*SITE_RULES, *url_rules.SPAM_HOSTS))


def well_rated(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a label of good quality."""
    # Labels grow with the corpus. Both sides are shuffled at any size, so that no task has to hold all ids.
    return documents.join(labels.where("quality = 1").select("doc_id").hint("merge"), "doc_id", "left_semi")


def check_text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Apply the quality rules to every document, with all well-rated documents as the trusted side."""
    documents = table(spark, root, "documents")
    trusted = well_rated(documents, table(spark, root, "labels"))
    return text_rules.apply_text_rules(documents, text_rules.likelihood_ratios(trusted, documents))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains: ``doc_id, item_id, start, share``."""
    found = templates.find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "start", "share")


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with large sources toned down: weights grow with the square root of a source's rows."""
    documents = table(spark, root, "documents")
    return mixing.mix_sources(documents, mixing.tempered_weights(documents))


def classify_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates and number of links: ``doc_id, class_id, links``."""
    return similar_texts.near_duplicates(spark, table(spark, root, "documents")).select("doc_id", "class_id", "links")


def cut_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier passage: ``doc_id, text, n_lines, removed_lines``."""
    return line_windows.remove_repeated_lines(table(spark, root, "documents"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that repeat an earlier one, exactly or nearly, with both places."""
    return passages.repeated_passages(spark, table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; returns where each piece lies, with a digest of its ids."""
    sequences = packing.pack_documents(spark, table(spark, root, "documents"), tokenizer_file(), END_OF_TEXT)
    return packing.digest_pieces(sequences)


def move_middles(spark: SparkSession, root: str) -> DataFrame:
    """Turn all documents into fill-in-middle texts and back; returns digests of both texts."""
    moved = infill.fill_in_middle(table(spark, root, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored_text("form", "output"), 256).alias("restored_sha256"))


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return divergence.source_divergence(spark, table(spark, root, "documents"))
