import random
import re

from cohortlens.llm.url_filter import TERMS_FILE, SiteRule, judge_urls, read_terms

RULES = [SiteRule("net/", "block"), SiteRule("example.net/en/", "allow"), SiteRule("example.com/de/", "block")]

CASES = {
    "http://a.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "https://example.com?u=/de/": ("example.com", "", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "http://xxx.example.org/": ("xxx.example.org", "/", None, "block"),
    "http://essex.example.org/adults": ("essex.example.org", "/adults", None, "allow"),
    "http://a.org/sex/sex/sex": ("a.org", "/sex/sex/sex", None, "allow"),
    "http://a.org/sex/casino": ("a.org", "/sex/casino", None, "block"),
    "http://cheap-pills.example.com/": ("cheap-pills.example.com", "/", None, "block"),
    "http://cheap.example.com/cheap": ("cheap.example.com", "/cheap", None, "allow"),
    "ftp://a.org/x#y://z": ("a.org", "/x", None, "allow"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(CASES)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(CASES.values()))
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_vocabulary_file():
    strict, soft = read_terms(TERMS_FILE.read_text(encoding="utf-8").splitlines())
    assert len(strict) > 100 and len(soft) > 150 and not strict & soft
    assert all(re.fullmatch("[a-z0-9]+(-[a-z0-9]+)*", term) for term in strict | soft)


def test_vocabulary_equals_a_plain_search(spark):
    """Random addresses of terms, parts of terms and harmless words, one of them very long."""
    strict, soft = read_terms(TERMS_FILE.read_text(encoding="utf-8").splitlines())
    rng = random.Random(2)
    words = sorted(soft) + rng.sample(sorted(strict), 12) + [t[:-1] for t in sorted(strict)] + ["news", "essay", "Zürich", "2024"] * 40
    urls = ["http://a.org/" + "".join(rng.choice(words) + rng.choice(["/", "-", "_", ".", "", "é", "%20"]) for _ in range(rng.randint(0, 5))) for _ in range(1500)]
    urls += [urls[0].upper(), urls[1], urls[1], "http://a.org/" + "news/" * 200_000 + "keygen", "http://a.org/" + "loans/" * 200_000]

    def rejected(url):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), url)
        found = {t for t in strict | soft if t in folded and re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", folded)}
        return bool(found & strict) or len(found & soft) >= 2

    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).collect()}
    assert got == {i: "block" if rejected(url) else "allow" for i, url in enumerate(urls)}
    assert 300 < sum(v == "block" for v in got.values()) < 1300
