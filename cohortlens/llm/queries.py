"""Corpus jobs over the tables of a data folder, each applied to every row."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.benchmark_overlap import contamination
from cohortlens.llm.license_scan import scan_licenses
from cohortlens.llm.line_dedup import remove_repeated_lines
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.quality_classifier import score_quality, train_on
from cohortlens.llm.quality_rules import judge_quality
from cohortlens.llm.secret_scan import labelled_findings, scan_secrets, train
from cohortlens.llm.similar_documents import Threshold, link_documents
from cohortlens.llm.token_counts import count_tokens
from cohortlens.llm.url_filter import SiteRule, judge_urls
from cohortlens.llm.vector_codes import compress_vectors
from cohortlens.llm.vector_links import link_vectors
from cohortlens.operators.ranking import null_safe_join
from cohortlens.session import broadcast_if_small, read_table


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    return link_documents(read_table(spark, base_dir, "documents"), words=3, threshold=Threshold(90, 100))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, in passages of ten words."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), span=10)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def token_counts(spark: SparkSession, base_dir: str, tokenizer: str = "piece_bpe_32k.model", limit: int = 4096) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of each document, and where its plainest statements stand."""
    scanned = scan_licenses(read_table(spark, base_dir, "documents"))
    base = F.filter("findings", lambda f: f.base)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found.label)), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.first_word).alias("first_word"),
        F.array_max(base.first_word).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max("findings.confidence"), F.lit(0.0)).alias("score"),
    )


# Sites whose pages are always or never taken.
SITE_RULES = [
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to take, judged by site rules and the vocabulary of their addresses."""
    return judge_urls(read_table(spark, base_dir, "pages"), SITE_RULES)


def secret_spans(spark: SparkSession, base_dir: str, training_rows: int = 3000) -> DataFrame:
    """Secrets in each document; the network is fitted on at most ``training_rows`` findings of either label."""
    docs = read_table(spark, base_dir, "documents")
    found = scan_secrets(docs, train(*labelled_findings(docs, training_rows)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind != "learned")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of each document and whether it is kept, by thresholds of its language and source."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_quality(read_table(spark, base_dir, "documents"))
    return judged.select("doc_id", *(F.col("measured")[c].alias(c) for c in counts), "base_failed", "kept")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that stand, nearly or exactly, earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))


def learnt_quality(spark: SparkSession, base_dir: str, label_rows: int = 6000, pool_rows: int = 6000) -> DataFrame:
    """Learnt quality of each document; the model is fitted on at most ``label_rows`` labelled documents."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, train_on(docs, read_table(spark, base_dir, "labels"), label_rows, pool_rows))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings as codes of eight bytes, with their error and that of all vectors of the same label."""
    coded, books = compress_vectors(read_table(spark, base_dir, "embeddings"), keep=("label",))
    listed = ",".join(str(x) for book in books for x in book.ravel().tolist())
    errors = broadcast_if_small(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return null_safe_join(coded, errors, ["label"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")
    )


def near_equal_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.98."""
    return link_vectors(read_table(spark, base_dir, "embeddings"), cosine=0.98)
