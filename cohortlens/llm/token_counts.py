"""Token counts of a corpus, kept in a cache of content digests.

Counting tokens is the dear part, and corpora repeat themselves between and
within versions.  Counts are therefore stored by the digest of the text and of
the tokenizer's file; a run encodes each text that the cache lacks once and
appends its count.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import run_dir

CACHE = "content string, n_tokens long"
ENCODED_AT_ONCE = 64


def load_counter(path: str):
    """Function from texts to token counts, without begin, end or other added tokens.

    ``.json`` files are read by ``tokenizers``, ``.model`` files by ``sentencepiece``.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def normalised(text: Column, path: str) -> Column:
    """The text in the form that the tokenizer counts: null is empty, and
    ``sentencepiece`` reads U+2581 and a space alike."""
    text = F.coalesce(text, F.lit(""))
    return F.replace(text, F.lit("▁"), F.lit(" ")) if path.endswith(".model") else text


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row; whole texts, null as the empty text.

    ``cache_path`` is a folder shared by the cluster that lasts between runs;
    without it the run starts an empty cache of its own.  Concurrent runs may
    store a count twice, which changes nothing.  ``tokenizer_path`` must exist
    on every machine.  Rows without an id and repeated rows are counted like
    all others; other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    cache = f"{(cache_path or run_dir(spark, 'token_counts')).rstrip('/')}/{version}"
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache)

    def encode(batches):
        count = load_counter(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), ENCODED_AT_ONCE):
                content, text = batch.slice(at, ENCODED_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([content, pa.array(count(text.to_pylist()), pa.int64())], ["content", "n_tokens"])

    text = normalised(F.col(text_col), tokenizer_path)
    texts = docs.select(F.sha2(text, 256).alias("content"), text.alias("text"))
    known = spark.read.schema(CACHE).parquet(cache)
    missing = texts.join(known, "content", "left_anti").dropDuplicates(["content"])
    missing.mapInArrow(encode, CACHE).write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE).parquet(cache).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    keyed = docs.select(F.col(id_col).alias("doc_id"), size.alias("n_bytes"), F.sha2(text, 256).alias("content"))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
