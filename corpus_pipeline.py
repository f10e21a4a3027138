"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, drops or changes some
of them, and returns the same columns; the last returns the packed pieces. The
results are written between stages, so a stage that fails is run again alone.

Null and empty texts score like any other and, if accepted, go on as documents
without words. Rows that share a doc_id are copies of one document: they are
kept or dropped together and never become more. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.packing import pack_documents
from casebook.llm.pii import without_personal_data
from casebook.llm.quality import ACCEPTED, quality_score, train_quality
from casebook.llm.repeats import remove_repeats
from casebook.llm.simhash import near_duplicate_groups
from casebook.llm.tables import StageTables, read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= ACCEPTED)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    later = near_duplicate_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document may end up empty."""
    cut = remove_repeats(docs).groupBy("doc_id").agg(F.first("text").alias("text"))
    return _with_text(docs.drop("text").join(cut, "doc_id"), F.col("text")).select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_text(docs, without_personal_data(F.col("text")))


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("personal data", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    stages = StageTables(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stages.keep(stage(spark, docs, tables_dir))
    return docs
