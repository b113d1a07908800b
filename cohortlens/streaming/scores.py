"""Per-submission accumulated scores kept current from a stream of score rows.

Score rows arrive as parquet files in a folder.  Each micro-batch is tagged
with the static catalogue match table (a broadcast stream-static join) and
folded into Structured Streaming aggregation state keyed by submission.  In
update mode every batch emits the new totals of the submissions it touched;
``foreachBatch`` writes them under the batch id (overwriting on a retry, so a
replayed batch is written once) and the current table is the latest row per
submission.  The checkpoint makes a restart continue without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.scores import SCORE_METRICS, SUBMISSION_KEY, nan_to_null
from cohortlens.session import broadcast_if_small


def _aggregates(metrics: list[str]) -> list:
    wc = F.col("wc")
    aggs = [F.count(F.lit(1)).alias("segment_count"), F.coalesce(F.sum(wc), F.lit(0)).alias("wc")]
    for m in metrics:
        x = nan_to_null(F.col(m))
        ok = x.isNotNull() & wc.isNotNull() & (wc > 0)
        aggs.append(F.try_divide(F.sum(F.when(ok, x * wc)), F.sum(F.when(ok, wc)).cast("double")).alias(m))
    return aggs


def start_score_stream(
    spark: SparkSession,
    rows: DataFrame,
    matches: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the accumulation query over the streaming frame ``rows``.

    ``matches`` is the static match table (one chosen export per assignment).
    Returns the running ``StreamingQuery``.
    """
    metrics = [m for m in SCORE_METRICS if m in rows.columns]
    chosen = matches.where(F.col("path").isNotNull()).select(
        F.col("path").alias("source_path"), "course_code", "term", "assignment_order"
    )
    tagged = rows.join(broadcast_if_small(chosen), "source_path")
    state = tagged.groupBy(*SUBMISSION_KEY).agg(*_aggregates(metrics))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/updates/_batch={batch_id}"
        )

    writer = state.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest accumulated row of every submission written so far."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    cols = [c for c in updates.columns if c not in SUBMISSION_KEY + ["_batch"]]
    best = updates.groupBy(*SUBMISSION_KEY).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("r"))
    return best.select(*SUBMISSION_KEY, *[F.col(f"r.{c}").alias(c) for c in cols])


def read_score_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Score rows arriving as parquet files in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(folder)
