"""Reports of the corpus operators over a folder with one Parquet file per table.

Each takes a session and the folder and applies its operator, with the
parameters meant for production, to the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.balance import pack_evenly
from tallyframe.llm.leaks import leaked_questions
from tallyframe.llm.licenses import license_spans
from tallyframe.llm.likelihood import document_scores
from tallyframe.llm.manifest import hash_tree
from tallyframe.llm.packing import pack
from tallyframe.llm.passages import without_repeated_passages
from tallyframe.llm.personal import personal_data
from tallyframe.llm.prefixes import token_counts
from tallyframe.llm.quality import quality
from tallyframe.llm.resampling import resample
from tallyframe.llm.similar import similar_documents
from tallyframe.llm.tokens import tokenizer_path
from tallyframe.llm.wrappers import page_texts


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes and tokens, whether it exceeds 1024 tokens, and how many of its characters fit them."""
    counts = token_counts("text", tokenizer_path("byte_bpe_50k.json"), 1024)
    return (
        _documents(spark, base)
        .select("doc_id", counts.alias("t"))
        .select("doc_id", "t.n_bytes", "t.n_tokens", (F.col("t.n_tokens") > 1024).alias("over_limit"), "t.fit_chars")
    )


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many of each kind of personal data it holds, and where."""
    count = lambda kind: F.size(F.filter("p.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (
        _documents(spark, base)
        .select("doc_id", personal_data("text").alias("p"))
        .select(
            "doc_id",
            *map(count, ["email", "ip", "card", "phone"]),
            F.sha2(_span_list("p.base").cast("binary"), 256).alias("base_sha256"),
            _span_list("p.found").alias("spans"),
        )
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, how well it packs, and whether to keep it."""
    return _documents(spark, base).select("doc_id", quality("text").alias("q")).select("doc_id", "q.*")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per piece of a document: the sequence of 4096 tokens it goes to, and its place there."""
    return pack(_documents(spark, base), tokenizer_path("word_bpe_49k.json"))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its number of shingles, and the least document it is linked with, directly or through others."""
    return similar_documents(_documents(spark, base))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other values: the question, and how much of it."""
    return leaked_questions(_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many lie in passages that also start elsewhere, and a digest of the others."""
    kept = without_repeated_passages(_documents(spark, base))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per web page: its main text and that text's length in characters."""
    texts = page_texts(spark.read.parquet(f"{base}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how likely its words are between their neighbours, by a network trained on all documents."""
    return document_scores(_documents(spark, base))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence texts and notices in the documents: which, how much of it, and where."""
    return license_spans(_documents(spark, base))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its digest, the roots above it, its proof, and whether the root still holds after a spot check.

    The spot check adds 1 to the stored length of every seventh document, by a
    checksum of its id, as silent damage would.
    """
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    damage = {"n_chars": F.when(picked, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    tree = hash_tree(_documents(spark, base), changes=damage)
    proof = F.sha2(F.array_join("path", "").cast("binary"), 256).alias("proof_sha256")
    verified = (F.col("changed_root") == F.col("root")).alias("verified")
    return tree.select("doc_id", "leaf", "subroot", "root", proof, F.col("changed_root").alias("folded_root"), verified)


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how much its words are like the benchmark's, and its rank among the tenth drawn for that."""
    return resample(_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def evenly_packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per piece of a document: the sequence of up to 1024 tokens it goes to, all of about the same cost, and its place there."""
    return pack_evenly(_documents(spark, base), tokenizer_path("byte_bpe_50k.json"))
