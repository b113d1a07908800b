"""Session helpers: table loading, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of a data folder, one parquet dataset each.
TABLES = (
    "assignments",
    "score_files",
    "score_segments",
    "exam_texts",
    "exam_uploads",
    "question_map",
    "exam_scores",
    "word_categories",
)

# Folders that run_dir has named and that go at the end of a temporary_run_dirs block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_run_dirs", default=None)

# Largest row count a side may have to be broadcast by an explicit hint.
BROADCAST_MAX_ROWS = 200_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def build_session(
    master: str | None = None,
    app_name: str = "cohortlens",
    shuffle_partitions: int | None = None,
    advisory_partition_bytes: str = "128m",
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and splits skewed partitions at run time, and
    coalesces shuffle partitions towards ``advisory_partition_bytes``, so
    ``shuffle_partitions`` can be set high for large inputs (for example a
    few per executor core) without small-data jobs paying for it.  Sessions
    use UTC, run without the web UI and remove checkpoint files once their
    frames are no longer referenced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for durable intermediate and output datasets.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would not be visible to other executors, so that is an
    error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        # Set on the context by the application; its parent is the shared folder.
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir is a static setting, so a running local session
    # only gets a context checkpoint folder of its own.
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    folder = f"{work_dir(spark)}/cohortlens/{job}/{uuid.uuid4().hex}"
    if (named := _temporary.get()) is not None:
        named.append(folder)
    return folder


@contextmanager
def temporary_run_dirs(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the folders that :func:`run_dir` names within this block, at its end.

    Gives the list of them; a folder taken from the list stays.
    """
    named: list[str] = []
    outer = _temporary.set(named)
    try:
        yield named
    finally:
        _temporary.reset(outer)
        for folder in named:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check runs a bounded job (``limit(max_rows + 1).count()``).  Beyond the
    bound the frame is returned unchanged, so the planner falls back to a
    shuffle join (with AQE it may still broadcast after measuring).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions when it has fewer.

    For CPU-heavy per-row work (decoding, splitting) on inputs stored in few
    large row groups: a table of many files already has enough partitions and
    is returned unchanged, so no shuffle is added at scale.  The default is
    the context's default parallelism.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and cut its lineage.

    Used for intermediate tables that several later steps (including
    driver-side size checks) read: they are computed once, and a lost
    executor re-reads the checkpoint instead of recomputing from the raw
    tables.  Sessions built with :func:`build_session` remove the files when
    the frame is no longer referenced.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
