"""Turns a raw document table into packed training sequences, stage by stage.

Every stage takes (spark, docs, base_dir) and returns a DataFrame; ``run``
stores each result as Parquet in the shared work folder and hands it on.  All
stages but the last return the columns of the documents table.  Null and empty
texts fail the quality rules; of repeated rows one is left after the near
duplicates.  Rows without an id pass every stage, as nothing tells them apart.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.benchmark_overlap import contamination
from cohortlens.llm.graphs import free_name, stored
from cohortlens.llm.line_dedup import remove_repeated_lines
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.quality_rules import judge_quality
from cohortlens.llm.similar_documents import Threshold, link_documents
from cohortlens.session import read_table, run_dir, temporary_run_dirs


def _without_rejected(docs: DataFrame, judged: DataFrame, keep: Column) -> DataFrame:
    """Rows of ``docs``, but for ids of which ``judged`` keeps no row; rows without an id stay.

    The rejected ids are stored first, so that a short list needs no shuffle of texts.
    """
    ids = judged.where("doc_id is not null").groupBy("doc_id").agg(F.bool_or(keep).alias("keep"))
    rejected = stored(ids.where("not keep").select("doc_id"), run_dir(docs.sparkSession, "rejected_documents"))
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of those that have the same id and text."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    repeated = stored(keyed.groupBy(key).count().where("count > 1").select(key), run_dir(docs.sparkSession, "repeated_rows"))
    single = keyed.join(repeated, key, "left_anti")
    return single.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key])).drop(key)


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return _without_rejected(docs, judge_quality(docs), F.col("kept"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those with nothing left go."""
    left = remove_repeated_lines(docs)
    left = left.where((F.col(left.columns[-1]) == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_kind(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles: that with the smallest id.  Repeated rows go too."""
    groups = link_documents(docs, words=5, threshold=Threshold(80, 100))
    return _without_rejected(_once(docs), groups, F.col("doc_id") == F.col("component_id"))


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item."""
    found = contamination(docs, read_table(spark, base_dir, "benchmark"), span=10)
    return _without_rejected(docs, found, ~F.col("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near duplicates", one_of_each_kind),
    ("benchmark decontamination", unseen_in_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of ``base_dir``.

    What a stage has stored is deleted once the next one's result is there.
    """
    docs, before = read_table(spark, base_dir, "documents"), []
    for _, stage in STAGES:
        with temporary_run_dirs(spark) as folders:
            result = stage(spark, docs, base_dir)
            kept = run_dir(spark, "corpus_pipeline")
            docs = stored(result, kept)
            folders.remove(kept)
            folders += before
            before = [kept]
    return docs
