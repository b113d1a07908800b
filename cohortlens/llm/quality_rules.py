"""Quality rules whose thresholds follow the corpus instead of fixed numbers.

Every text is measured once.  The measures of each language and source go into
quantile sketches, which merge: sources with few documents use the merged
sketch of their language, small languages that of the corpus.  A document fails
a rule where its measure lies far outside the middle half of its group.  All of
it is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graphs import stored
from cohortlens.session import run_dir

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5


class Rule(NamedTuple):
    """Fail above ``upper quartile + reach * (upper - lower quartile)``, but never within ``slack`` of the upper quartile."""

    measure: str
    slack: float
    reach: float = 3.0


RULES = (
    Rule("symbols_per_word", slack=0.1),
    Rule("capitals_per_char", slack=0.2),
    Rule("repeated_lines", slack=0.4),
    Rule("repeated_words", slack=0.1),  # half the share that fails everywhere; spares one chance repeat
    Rule("chars_per_word", slack=6.0),
)
MEASURES = tuple(rule.measure for rule in RULES)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside any run of five that stands in the text twice or more."""

    def count(runs: Column) -> Column:
        # Equal runs are neighbours once sorted; each entry is (hash, place).
        same = lambda x, i, step: F.coalesce(F.get(runs, i + step)["h"] == x["h"], F.lit(False))
        places = F.array_sort(F.transform(F.filter(runs, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["at"]))
        covered = lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0),
            lambda total, x: total + x,
        )
        return _let(places, covered)

    def repeated(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.size(w) - WINDOW + 1), lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
        entries = lambda h: _let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), count)
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), entries(h)).otherwise(0))

    return F.when(F.size(words) > WINDOW, repeated(words)).otherwise(0)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``measured``: counts and measures of the whole text; null is the empty text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n"),
        F.length(F.array_join(w, "")).cast("long").alias("chars"),
        _repeated_words(w).cast("long").alias("again"),
    )
    counts = F.struct(
        _let(words, of_words).alias("words"),
        count(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        count("[A-Z]").cast("long").alias("n_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
    )

    def measures(c: Column) -> Column:
        share = lambda a, b: a / F.greatest(b, F.lit(1))
        return F.struct(
            c.words.n.alias("n_words"),
            c.words.chars.alias("word_chars"),
            c.n_symbols.alias("n_symbols"),
            c.lines.again.alias("n_dup_lines"),
            c.words.again.alias("n_repeat_words"),
            share(c.n_symbols, c.words.n).alias("symbols_per_word"),
            share(c.n_capitals, c.words.chars).alias("capitals_per_char"),
            share(c.lines.again, c.lines.n).alias("repeated_lines"),
            share(c.words.again, c.words.n).alias("repeated_words"),
            share(c.words.chars, c.words.n).alias("chars_per_word"),
        )

    return docs.withColumn("measured", _let(counts, measures))


def thresholds(measured: DataFrame, rules: tuple[Rule, ...] = RULES, least_rows: int = 200) -> DataFrame:
    """(lang, source, limits): the upper limit of every rule for each language and source.

    ``measured`` has ``lang``, ``source`` and a column for each measure.  One
    sketch is built per language and source; those of groups under
    ``least_rows`` documents are merged upwards.
    """
    names = [rule.measure for rule in rules]
    sketch = [F.kll_sketch_agg_double(name).alias(name) for name in names]
    own = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch)
    own = stored(own, run_dir(measured.sparkSession, "quality_sketches"))
    merged = [F.kll_merge_agg_double(name).alias(name) for name in names]
    total = lambda *keys: own.groupBy(*keys).agg(F.sum("n").alias("n"), *merged)
    as_struct = lambda df, name, *keys: df.select(*keys, F.struct("n", *names).alias(name))
    groups = own.select("lang", "source", F.struct("n", *names).alias("own"))
    language = as_struct(total("lang"), "language", F.col("lang").alias("of"))
    groups = groups.join(language, F.col("lang").eqNullSafe(F.col("of")), "left").join(F.broadcast(as_struct(total(), "all")))
    chosen = F.when(F.col("own.n") >= least_rows, F.col("own")).when(F.col("language.n") >= least_rows, F.col("language")).otherwise(F.col("all"))
    quartile = lambda rule, q: F.kll_sketch_get_quantile_double(F.col("chosen")[rule.measure], F.lit(q))
    limit = lambda rule: quartile(rule, 0.75) + F.greatest(F.lit(rule.slack), rule.reach * (quartile(rule, 0.75) - quartile(rule, 0.25)))
    return groups.withColumn("chosen", chosen).select("lang", "source", F.struct(*(limit(r).alias(r.measure) for r in rules)).alias("limits"))


def judge_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_rows: int = 200,
) -> DataFrame:
    """(doc_id, measured, base_failed, failed, kept) for every row.

    ``base_failed`` holds for texts of under 10 words and for those where over a
    fifth of the words repeat; these are no reading matter whatever the corpus
    looks like, and take no part in the sketches.  ``failed`` lists the adaptive
    rules that the text breaks.  Null languages and sources are groups of their
    own; null texts are empty.  Other columns are not read.
    """
    kept = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text")
    )
    measured = measure(kept).drop("text")
    poor = (F.col("measured.n_words") < 10) | (100 * F.col("measured.n_repeat_words") > 20 * F.col("measured.n_words"))
    measured = stored(measured.withColumn("base_failed", poor), run_dir(docs.sparkSession, "quality_measures"))
    limits = thresholds(measured.where("not base_failed").select("lang", "source", "measured.*"), rules, least_rows)
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    broken = [F.when(F.col("measured")[r.measure] > F.col("limits")[r.measure], F.lit(r.measure)) for r in rules]
    judged = measured.join(limits, same, "left").withColumn("failed", F.array_compact(F.array(*broken)))
    return judged.select("doc_id", "measured", "base_failed", "failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))
