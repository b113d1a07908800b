import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import token_counts
from cohortlens.llm.token_counts import count_tokens

TEXTS = ["", None, " ", "a", "a  b\n\nc", "</s> <s>", "▁ x ▁▁y", "été 😀 \x00 z", "word " * 5000, "a", "A"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, content long").repartition(3)


def exact(path, text):
    if path.endswith(".model"):
        return len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_are_the_librarys(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), exact(path, t or "")) for i, t in enumerate(TEXTS)}


def test_cache_is_used_and_grows(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first = sorted(map(tuple, count_tokens(docs.where("doc_id < 6"), path, scratch).collect()))
    folder = os.path.join(scratch, next(d for d in os.listdir(scratch)))
    stored = spark.read.schema(token_counts.CACHE).parquet(folder)
    assert stored.count() == 5  # null and the empty text are one
    again = sorted(map(tuple, count_tokens(docs, path, scratch).collect()))
    assert again[:6] == first
    stored = spark.read.schema(token_counts.CACHE).parquet(folder)
    assert stored.count() == stored.select("content").distinct().count() == len(set(TEXTS) - {None})


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
