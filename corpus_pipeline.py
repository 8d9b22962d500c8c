"""Prepares a text corpus for training, from raw documents to shards.

Every stage takes the documents that the one before has kept, and its result is
written as Parquet before the next stage reads it, so a stopped run loses one
stage at most. All stages but the last return the columns of ``documents``;
other columns are dropped on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import curriculum, decontamination, language_id, sharding, similar_texts
from tarmac.llm.storage import stored, with_stored_order

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents whose language is less certain than this go.
LEAST_CERTAIN = 0.5
SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go."""
    docs = docs.select(COLUMNS)
    found = language_id.identify_languages(docs, language_id.train(docs), tuple(COLUMNS))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; of rows equal in id and text, one."""
    docs = docs.select(COLUMNS)
    kept = similar_texts.similar_text_components(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    same = docs["doc_id"].eqNullSafe(F.col("kept"))
    return docs.join(kept.select(F.col("doc_id").alias("kept")), same, "left_semi").dropDuplicates(["doc_id", "text"])


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.without_contaminated(docs.select(COLUMNS), benchmark)


def training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in training order."""
    docs = docs.select(COLUMNS)
    return curriculum.arrange(docs, curriculum.allocate(docs, curriculum.cycling_schedules))


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their place in training order, from 0, and their shard; copies of a text share one."""
    return sharding.assign_shards(with_stored_order(docs, COLUMNS, "position"), SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", no_benchmark_items),
    ("mixing", training_order),
    ("sharding", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
