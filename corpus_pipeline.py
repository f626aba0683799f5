"""From raw documents to packed training sequences, in stages that each write what they keep.

Rejected, repeated and leaking documents go, personal data is masked, and what
is left is packed.  A stage that fails can be run again from its predecessor's
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.leaks import leaked_questions
from tallyframe.llm.packing import pack
from tallyframe.llm.personal import without_personal_data
from tallyframe.llm.quality import quality
from tallyframe.llm.similar import similar_documents
from tallyframe.llm.tokens import tokenizer_path
from tallyframe.session import new_work_dir


def reject_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep; those without text go."""
    return docs.filter(quality("text").getField("kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The least document of each group of similar ones.  Rows without an id stay."""
    others = similar_documents(docs.select("doc_id", "text")).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that leak no question of the folder's ``benchmark`` table.  Rows without an id stay."""
    leaks = leaked_questions(docs, spark.read.parquet(f"{base}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document with its personal data replaced, and the length of its text brought up to date."""
    masked = docs.withColumn("text", without_personal_data("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_poor),
    ("similar documents", one_of_each_group),
    ("benchmark leaks", without_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        kept = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
