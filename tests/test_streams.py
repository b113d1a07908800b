"""The score stream over files that arrive in two waves, restarted from its checkpoint."""

import glob
import math
import os

from pyspark.sql import functions as F

from cohortlens.plans import analysis
from cohortlens.session import read_table
from cohortlens.streaming.scores import current_scores, read_score_stream, start_score_stream


def test_score_stream_restart_equals_batch(spark, sf001, scratch):
    segments = read_table(spark, sf001, "score_segments")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    parts = segments.withColumn("_part", F.pmod(F.xxhash64("filename", "segment", "wc"), F.lit(4)))

    def arrive(i):
        staged = os.path.join(scratch, f"staged{i}")
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staged)
        for n, f in enumerate(glob.glob(os.path.join(staged, "*.parquet"))):
            os.rename(f, os.path.join(incoming, f"part{i}_{n}.parquet"))

    matches = analysis.match_files(spark, sf001)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for wave in ([0, 1], [2, 3]):
        for i in wave:
            arrive(i)
        stream = read_score_stream(spark, incoming, segments.schema)
        start_score_stream(spark, stream, matches, out, ckpt).awaitTermination()
    got = {tuple(r[k] for k in ("course_code", "term", "assignment_order", "filename")): r
           for r in current_scores(spark, out).collect()}
    want = {tuple(r[k] for k in ("course_code", "term", "assignment_order", "filename")): r
            for r in analysis.accumulate_segments(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.segment_count, g.wc) == (w.segment_count, w.wc)
        for m in ("analytic", "tone", "cogproc", "authentic"):
            assert (g[m] is None) == (w[m] is None)
            if w[m] is not None:
                assert math.isclose(g[m], w[m], rel_tol=1e-9)
