import os
import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the stages use for columns of their own.
MORE = ", removed_lines int, row_key string, kept boolean, component_id long"


def test_stages_take_out_what_they_should(spark, scratch):
    rng = random.Random(3)
    words = [a + b for a in ("ba", "co", "di", "fu", "ge", "ha", "li") for b in ("ran", "sel", "tim", "von", "wup", "xar", "yed", "zok")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = text(30)
    docs = {i: text(rng.randint(60, 90)) for i in range(40)}
    docs[50] = docs[3] + " " + text(2)  # nearly a copy
    docs[51] = text(40) + "\n" + item + "\n" + text(40)  # has a benchmark item
    docs[52] = "too few words"
    docs[53] = None
    docs[54] = text(40) + "\n" + text(3000)  # longer than a sequence
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs.items()]
    rows += [rows[5], (None, text(70), None, None, None)]
    rows = [(*row, 7, "k", False, 1) for row in rows]
    spark.createDataFrame(rows, DOCUMENTS + MORE).repartition(3).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    placed = corpus_pipeline.run(spark, scratch).collect()
    first = sorted(r.doc_id for r in placed if r.piece == 0 and r.doc_id is not None)
    assert first == [*range(40), 54]
    assert sum(r.doc_id is None for r in placed) == 1
    assert {r.piece for r in placed if r.doc_id != 54} == {0} and max(r.piece for r in placed) > 0


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_only_the_result_stays_on_disk(spark, scratch):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir").replace("file:", ""), "cohortlens")
    stored = lambda: {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}
    spark.createDataFrame([(i, f"{i} " + "one two three four " * 9, "en", "web", 9) for i in range(4)], DOCUMENTS).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    before = stored()
    result = corpus_pipeline.run(spark, scratch)
    assert {f"file://{f}" for f in stored() - before} == {f.replace("file:/", "file:///", 1) if not f.startswith("file:///") else f for f in result.inputFiles()}
