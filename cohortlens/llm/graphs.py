"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import run_dir


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so nothing before it runs again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__`` and so on that ``df`` has no column of."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest node reachable from each linked node, as (node, component).

    Alternates two steps until nothing changes: every node sends its larger,
    then its smaller neighbours to the smallest one it knows.  The number of
    steps grows with the logarithm of the longest path.  Each step is one
    aggregation and one join on node ids, and is stored in the shared work
    folder, so a lost executor repeats one step at most.  Links with a null
    end, and links of a node with itself, are left out; no links give no rows.
    """
    folder = run_dir(links.sparkSession, "components")
    a, b = F.col(left), F.col(right)
    edges = stored(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), f"{folder}/0"
    )
    signature = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before, step = signature(edges), 0
    while before[0]:
        step += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = stored(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").union(least.select("u", F.col("m").alias("v"))).distinct(),
            f"{folder}/{step}",
        )
        after = signature(edges)
        if after == before:
            break
        before = after
    stars = edges.groupBy("u").agg(F.min("v").alias("component"))
    return stars.withColumnRenamed("u", "node").union(edges.select("v", "v").distinct())
