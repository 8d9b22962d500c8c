"""The operators applied to the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import (
    curriculum, decontamination, language_id, licenses, line_rules, quality, repeated_lines, sharding, similar_texts,
    toxicity, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, learned from the rated ones."""
    docs = _table(spark, data_dir, "documents")
    return quality.grade_documents(docs, quality.train(docs, _table(spark, data_dir, "labels")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    return language_id.language_listing(_table(spark, data_dir, "documents"))


def shard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return sharding.shard_listing(_table(spark, data_dir, "documents"), 24)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_texts.similar_text_components(_table(spark, data_dir, "documents"), 3, 90)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.contaminated_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a 5:2:1 curriculum over the sources takes of each document."""
    return curriculum.mix_listing(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages' records as read back from a content-addressed archive."""
    return warc.archive_round_trip(_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents are or have as a line."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def line_rules_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether enough of its lines are content."""
    docs = _table(spark, data_dir, "documents")
    return line_rules.check_lines(docs, line_rules.train(docs, _table(spark, data_dir, "labels")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from two thirds of the labels."""
    return toxicity.toxicity_listing(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when lines that at least three of them share stay in one."""
    return repeated_lines.kept_text_digests(_table(spark, data_dir, "documents"))
