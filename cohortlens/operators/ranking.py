"""Exact running counts, ranks and quantiles without one task per group.

A window partitioned by a metric or a cohort puts the whole group in one task,
and one group may hold a large share of all rows.  ``running_counts`` bounds
every window by the same plan for every size:

1. The caller passes a histogram: one row per (key, value) with counts, so
   repeated values (ties) are already one row.
2. The histogram is dealt into ranges over (key, value), which cut through
   large keys, and stored with the number of its range, as a second sampling
   could cut elsewhere.
3. A table of totals per key and range gives each range its offset, and the
   running count is a window per (key, range) plus that offset.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import broadcast_if_small, materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_counts(
    hist: DataFrame, keys: list[str], order: list[str], counts: list[str], ranges: int | None = None
) -> DataFrame:
    """Add ``<c>_cum`` and ``<c>_total`` for each count column: the sums of ``c`` over the
    rows of the same key up to this row's ``order`` value, and over all of them.

    ``hist`` must have one row per (keys, order); order values must be
    non-null.  ``ranges`` defaults to the session's shuffle partitions.
    """
    dealt = hist.repartitionByRange(*([ranges] if ranges else []), *keys, *order)
    dealt = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    totals = dealt.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in counts])
    key = Window.partitionBy(*keys)
    before = key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_range",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in counts],
        *[F.sum(f"_t_{c}").over(key).alias(f"{c}_total") for c in counts],
    )
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return null_safe_join(dealt, offsets, keys + ["_range"]).select(
        *hist.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"{c}_cum") for c in counts],
        *[f"{c}_total" for c in counts],
    )


def dense_rank(df: DataFrame, keys: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Distinct (keys, order) rows with their dense rank within ``keys`` (from 1)."""
    hist = df.select(*keys, *order).where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in order])
    ).distinct().withColumn("_one", F.lit(1).cast("long"))
    ranked = running_counts(hist, keys, order, ["_one"])
    return ranked.select(*keys, *order, F.col("_one_cum").alias(name))


def row_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Rows of ``df`` with their 1-based position in ``order`` over the whole frame.

    ``order`` must identify rows uniquely.  Distributed: no single-partition window.
    """
    hist = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_counts(hist, [], order, ["_one"])
    return ranked.withColumnRenamed("_one_cum", name).drop("_one", "_one_total")


def rank_sums(df: DataFrame, keys: list[str], value: str, group: str) -> DataFrame:
    """Per (keys, group): ``n_i`` rows, their sum of midranks ``r_i`` within ``keys``, ``ties``, ``lo`` and ``hi``.

    A midrank is the average rank of equal values, ranks from 1; ``ties`` sums
    t^2 - 1 over the group's rows, t being the rows of the key with that value.
    Rows move into sorted ranges of (keys, value), and then equal values
    together.  A row's place in its range gives its rank but for the rows of
    the key in earlier ranges, which are counted from the sums of the ranges.
    """
    at = df.select(*keys, value, group).repartitionByRange(*keys, value).sortWithinPartitions(*keys, value)
    at = at.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at"))
    same = Window.partitionBy(*keys, value)
    t = F.count(F.lit(1)).over(same)
    tied = at.select("*", t.cast("double").alias("_t"), ((F.min("_at").over(same) + F.max("_at").over(same)) / 2).alias("_mid"))
    # Places count from the first row of the key in the range, so that the sums stay small.
    sums = tied.groupBy(*keys, "_range", group).agg(
        F.count(F.lit(1)).alias("_c"), F.sum("_mid").alias("_s"), F.min("_at").alias("_first"),
        F.sum(F.col("_t") * F.col("_t") - 1).alias("ties"), F.min(value).alias("lo"), F.max(value).alias("hi"),
    )
    in_range = Window.partitionBy(*keys, "_range")
    first = F.min("_first").over(in_range)
    placed = sums.withColumn("_s", F.col("_s") - F.col("_c") * (first - 1))
    before = Window.partitionBy(*keys).orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_c").over(before), F.lit(0))
    return placed.withColumn("_s", F.col("_s") + F.col("_c") * earlier).groupBy(*keys, group).agg(
        F.sum("_c").alias("n_i"), F.sum("_s").alias("r_i"), F.sum("ties").alias("ties"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def pair_rank_sums(df: DataFrame, key: str, value: str, group: str, block: int = 16) -> DataFrame:
    """What rank-sum tests of every two groups of a key need, as (key, a, b, above, ties).

    ``key`` and ``group`` are small integers.  For groups a < b, ``above`` counts
    the pairs of rows in which a's value is the larger one, equal values as half,
    and ``ties`` sums 3 x y (x + y) over the values, x and y being the rows of a
    and b with that value.  Rows with a = b have the group's size and the sum
    of x^3 - x.

    Counts of equal values move into sorted ranges of (key, value).  Each range
    compares its groups by running counts, ``block`` of them at a time; rows of
    different ranges are compared by the sizes of the groups in each.
    """

    def compare(batches):
        number = TaskContext.get().partitionId()
        sums, rest = {}, None

        def add(keys, values, missing, groups, counts):
            """Sums over rows whose last value has no more rows."""
            for first, last in zip(starts := np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), np.append(starts[1:], len(keys))):
                v, none, g, n = (x[first:last] for x in (values, missing, groups, counts))
                equal = ((v[1:] == v[:-1]) | (np.isnan(v[1:]) & np.isnan(v[:-1]))) & (none[1:] == none[:-1])
                at = np.append(0, np.cumsum(~equal))
                order = np.argsort(g, kind="stable")
                runs = np.flatnonzero(np.append(True, np.diff(g[order]) > 0))
                own, x, at_row = g[order][runs], n[order][:, None], at[order]
                size, above, ties = sums.setdefault(int(keys[first]), (defaultdict(float), defaultdict(float), defaultdict(float)))
                known = np.array(sorted({*size, *own.tolist()}))
                for a, t in zip(own.tolist(), np.add.reduceat(n[order] ** 3 - n[order], runs)):
                    ties[a, a] += t
                for low in range(0, len(known), block):
                    others = known[low : low + block]
                    column = np.searchsorted(others, g)
                    chosen = others[np.minimum(column, len(others) - 1)] == g
                    y = np.zeros((at[-1] + 1, len(others)))
                    y[at[chosen], column[chosen]] = n[chosen]
                    below = np.cumsum(y, axis=0) - y / 2 + [size.get(b, 0.0) for b in others.tolist()]
                    y = y[at_row]
                    more = np.add.reduceat(x * below[at_row], runs), np.add.reduceat(3 * x * y * (x + y), runs)
                    for i, a in enumerate(own.tolist()):
                        for j, b in enumerate(others.tolist()):
                            if a < b:
                                above[a, b] += more[0][i, j]
                                ties[a, b] += more[1][i, j]
                for a, k in zip(own.tolist(), np.add.reduceat(n[order], runs).tolist()):
                    size[a] += k

        for batch in batches:
            now = [batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(float), batch.column(1).is_null().to_numpy(zero_copy_only=False)]
            now += [batch.column(2).to_numpy(), batch.column(3).to_numpy().astype(float)]
            rest = now if rest is None else [np.concatenate(pair) for pair in zip(rest, now)]
            if len(rest[0]):
                k, v, none = rest[:3]
                last = (k == k[-1]) & (none == none[-1]) & ((v == v[-1]) | (np.isnan(v) & np.isnan(v[-1])))
                whole = int(np.argmax(last))  # the last value may go on
                if whole:
                    add(*(x[:whole] for x in rest))
                rest = [x[whole:] for x in rest]
        if rest is not None and len(rest[0]):
            add(*rest)
        for k, (size, above, ties) in sums.items():
            rows = [(k, number, a, a, n, ties[a, a]) for a, n in size.items()]
            rows += [(k, number, a, b, n, ties[a, b]) for (a, b), n in above.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] * 4 + [pa.float64()] * 2)], ["key", "range", "a", "b", "above", "ties"])

    counted = df.select(F.col(key).cast("int").alias("key"), F.col(value).alias("value"), F.col(group).cast("int").alias("group"))
    counted = counted.groupBy("key", "value", "group").agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange("key", "value").sortWithinPartitions("key", "value")
    found = materialize(ranges.mapInArrow(compare, "key int, range int, a int, b int, above double, ties double"))
    # Each group's rows in a range are above all rows of earlier ranges.
    sizes = found.where("a = b").select("key", "range", "a", F.col("above").alias("n"))
    every = sizes.select("key", "range").distinct().join(sizes.select("key", F.col("a").alias("b")).distinct(), "key")
    so_far = Window.partitionBy("key", "b").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    of_b = sizes.withColumnRenamed("a", "b").withColumnRenamed("n", "_n")
    before = every.join(of_b, ["key", "range", "b"], "left").withColumn("_before", F.coalesce(F.sum("_n").over(so_far), F.lit(0.0)))
    apart = sizes.join(before, ["key", "range"]).where("a < b").select("key", "a", "b", (F.col("n") * F.col("_before")).alias("above"), F.lit(0.0).alias("ties"))
    total = found.drop("range").unionByName(apart).groupBy("key", "a", "b").agg(F.sum("above").alias("above"), F.sum("ties").alias("ties"))
    return total.withColumnRenamed("key", key)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float], parts: int = 32) -> DataFrame:
    """Exact quantiles per key by linear interpolation at position (n - 1) p.

    ``probs`` maps output column names to probabilities.  Each key's span of
    values is cut into ``parts`` of equal width, and their counts tell which
    parts hold the needed ranks.  Only values in those are ranked, so most rows
    are counted where they are read and no group is ever buffered whole.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(*keys, value)
    ends = broadcast_if_small(materialize(rows.groupBy(*keys).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))))
    width = F.col("_hi").cast("double") - F.col("_lo")
    part = F.least(F.floor((v - F.col("_lo")) / width * parts), F.lit(parts - 1))
    part = F.when((width > 0) & (width < float("inf")), part).otherwise(0).cast("int")  # infinite ends: one part
    dealt = null_safe_join(rows, ends, keys).select(*keys, value, part.alias("_part"))

    key = Window.partitionBy(*keys)  # one row per part
    before = key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_size")).select(
        *keys, "_part", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), F.sum("_size").over(key).alias("_n")
    )
    n = F.col("_n")
    targets = {}
    for name, p in probs.items():
        pos = (n - 1) * F.lit(float(p))
        lo = F.floor(pos)
        targets[name] = (lo, F.least(lo + 1, n - 1), pos - lo)

    def any_in(first: Column, size: Column) -> Column:
        return reduce(lambda a, b: a | b, [(first <= r) & (r < first + size) for lo, hi, _ in targets.values() for r in (lo, hi)])

    needed = sizes.where(any_in(F.col("_before"), F.col("_size"))).select(*keys, "_part", "_before", "_n")
    inside = null_safe_join(dealt, broadcast_if_small(materialize(needed)), [*keys, "_part"])
    of_part = [*keys, "_part", "_before", "_n"]
    ranked = running_counts(inside.groupBy(*of_part, value).agg(F.count(F.lit(1)).alias("cnt")), of_part, [value], ["cnt"])
    first_rank = F.col("_before") + F.col("cnt_cum") - F.col("cnt")
    covers = lambda r: (first_rank <= r) & (r < first_rank + F.col("cnt"))
    aggs = []
    for name, (lo, hi, frac) in targets.items():
        aggs += [
            F.max(F.when(covers(lo), F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(covers(hi), F.col(value))).alias(f"_hi_{name}"),
            F.max(frac).alias(f"_f_{name}"),
        ]
    picked = ranked.where(any_in(first_rank, F.col("cnt"))).groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys,
        *[
            (F.col(f"_lo_{k}") + F.col(f"_f_{k}") * (F.col(f"_hi_{k}") - F.col(f"_lo_{k}"))).alias(k)
            for k in probs
        ],
    )
