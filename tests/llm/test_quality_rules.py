import random
import re
from collections import Counter

from cohortlens.llm.quality_rules import judge_quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def prose(rng, n):
    return " ".join(rng.choice(["river", "Stone", "été", "walks", "green", "under"]) + str(rng.randrange(60)) for _ in range(n))


def test_measures_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d e", "a b c d e a b c d e", "a " * 40, "x\r\nx\r\n\nx", "a\x0bb\x0cc\u00a0d 😀#|", "\n \n \n"]
    for _ in range(60):
        parts = [prose(rng, rng.randint(0, 30)) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice(["\n", " ", "\n\n"]).join(parts + rng.choices(parts, k=rng.randint(0, 3))))
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n long")
    got = judge_quality(docs).select("doc_id", "measured.*", "base_failed").collect()
    assert len(got) == len(texts)
    for row in got:
        want = brute_force(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_thresholds_follow_each_source(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = prose(rng, 60)
        if i % 3 == 0:  # a source of price lists, where symbols are normal
            rows.append((i, words.replace(" ", " $ "), "en", "prices"))
        elif i % 50 == 1:  # junk among prose
            rows.append((i, words.replace(" ", "*** "), "en", "prose"))
        else:
            rows.append((i, words, "en", "prose"))
    rows.append((900, prose(rng, 60), None, None))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sorted(i for i, keep in kept.items() if not keep) == [i for i in range(900) if i % 3 and i % 50 == 1]


def test_repeated_words_are_judged_by_source(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words, form = prose(rng, 60), i % 2 == 0  # forms repeat a phrase, prose seldom does
        phrase = " ".join(words.split(" ")[:5])
        rows.append((i, f"{words} {phrase}" if form or i % 50 == 1 else words, "en", "forms" if form else "prose"))
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in judged)
    assert sorted(r.doc_id for r in judged if not r.kept) == list(range(1, 600, 50))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert judge_quality(docs).collect() == []
