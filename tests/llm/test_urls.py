"""Address parts, rules, word splitting and the learned verdict, against plain versions."""

import math
from collections import Counter
from itertools import product

import pytest

from flowload.llm import urls

ALLOW, BLOCK = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]
SCHEMA = "page_id long, url string, host string, row string"
ODD = [None, "", "no scheme", "://", "http://", "http://A.COM", "http://a.com?x=/en/", "http://É.Com/En/a?b#c", "x://a.com#/y",
       "http://example.com/en/1", "http://www.example.com/en/1", "http://m.www.example.com/en/", "http://notexample.com/en/1",
       "http://a.net/es/?u=http://b.com/en/", "http://a\nb.com/x\ny", "http://net/es/", "http://" + "spamfarm" * 500 + ".org/" + "a/" * 9000]


def parts(url):
    _, found, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    return host, path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]


def rule_of(host, path):
    fitting = [r for r in ALLOW + BLOCK for name, start in [r.split("/", 1)]
               if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    return max(fitting, key=len, default=None)


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame([("spam", 50), ("farm", 40), ("news", 60), ("daily", 30), ("new", 90), ("s", 5), ("a", 9)], "word string, n long")


@pytest.fixture(scope="module")
def judged(spark, words):
    learned = [f"http://{h}.{top}/{p}/{i}" for i, (h, top, p) in enumerate(product(["dailynews", "news"], ["com"], ["de", "fr"]))]
    learned += [f"http://spamfarm{i}.net/es/{i}" for i in range(6)]
    asked = ["http://spamfarm.org/es/9", "http://newsdaily.org/de/77", "http://unseen.org/zz"]
    rows = [(i, u, "clash", "clash") for i, u in enumerate(ODD + learned + asked)] + [(None, ODD[9], None, None), (9, ODD[9], "clash", "clash")]
    done = urls.judge_urls(spark.createDataFrame(rows, SCHEMA).repartition(3), words, ALLOW, BLOCK)
    assert done.columns == ["page_id", "url", "host", "row", "judged"]
    return rows, done.collect()


def test_rules_decide_where_they_fit(judged):
    rows, got = judged
    assert Counter(r.url for r in got) == Counter(r[1] for r in rows)
    for row in got:
        host, path = parts(row.url)
        rule = rule_of(host, path)
        assert (row.judged.host, row.judged.path, row.judged.rule) == (host, path, rule)
        if rule:
            assert row.judged.verdict == ("allow" if rule in ALLOW else "block")


def test_other_addresses_are_decided_by_naive_bayes_over_their_words(judged):
    import re

    _, got = judged

    def tokens(row):
        path = re.sub(r"\d+", "0", row.judged.path.lower())
        return [*row.judged.host_words, *("/" + t for t in re.findall(r"[^\W_]+", path))]

    seen = {True: Counter(), False: Counter()}
    examples = Counter()
    for row in got:
        if row.judged.rule:
            seen[row.judged.rule in BLOCK].update(tokens(row))
            examples[row.judged.rule in BLOCK] += 1
    known = set(seen[True]) | set(seen[False])
    totals = {c: sum(seen[c].values()) + len(known) for c in seen}
    for row in got:
        odds = math.log((examples[True] + 1) / (examples[False] + 1))
        odds += sum(math.log((seen[True][t] + 1) / totals[True]) - math.log((seen[False][t] + 1) / totals[False])
                    for t in tokens(row) if t in known)
        assert row.judged.log_odds == pytest.approx(odds, abs=1e-6)
        if not row.judged.rule:
            assert row.judged.verdict == ("block" if row.judged.log_odds > 0 else "allow")
    verdicts = {r.url: r.judged.verdict for r in got}
    assert verdicts["http://spamfarm.org/es/9"] == "block" and verdicts["http://newsdaily.org/de/77"] == "allow"


def test_hosts_are_split_into_their_most_probable_words(spark, words):
    hosts = spark.createDataFrame([("spamfarm.daily-news.org",), ("newspam",), ("",), ("qzx",)], "host string")
    got = {r.host: r.tokens for r in urls.host_words(hosts, words).collect()}
    assert got == {"spamfarm.daily-news.org": ["spam", "farm", "daily", "news", "org"], "newspam": ["new", "spam"], "qzx": ["qzx"]}


def test_words_of_pages_leave_out_tags_and_scripts(spark):
    pages = spark.createDataFrame([("<p class='x'>Ab ab</p><script>var no = 1</script><!-- no -->É2c",), (None,), ("",)], "html string")
    assert dict(map(tuple, urls.word_counts(pages, "html").collect())) == {"ab": 2, "é": 1, "c": 1}


def test_no_addresses_and_contradicting_rules(spark, words):
    assert urls.judge_urls(spark.createDataFrame([], SCHEMA), words, ALLOW, BLOCK).count() == 0
    with pytest.raises(ValueError, match="com/"):
        urls.judge_urls(spark.createDataFrame([], SCHEMA), words, ["com/"], ["com/"])
