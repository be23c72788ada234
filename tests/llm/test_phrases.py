"""Phrase mining against plain counting."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from flowload.llm import phrases

SCHEMA = "text string, lang string, n long, phrase string"


def plain(rows, min_count, top, absorbed=80):
    counts = defaultdict(Counter)
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if len(p) > 1 and n >= min_count}
        gone = {p[i:i + size] for p, n in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                if 100 * n >= absorbed * count[p[i:i + size]]}
        scored = []
        for p, n in frequent.items():
            if p not in gone:
                score, cut = min((2_000_000 * n // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        total = sum(n for p, n in count.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -n, a, b, total, -score)
                   for i, (score, n, p, a, b) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["New", "york", "café", "日本", "the", "The", "a", "of", "x\u00a0y", "e-mail", "é"]
    made = [(" ".join(draw.choices(words, range(1, 12), k=40)) + draw.choice([".", "!\n", ", ", "\t "]), draw.choice(["en", "fr", None]), 1, "x")
            for _ in range(60)]
    odd = [(None, "en", None, None), ("", None, 1, None), (" \t\n.", "de", 1, "y"), (" . ", "", 1, "y"), ("ha " * 30_000, "en", 1, "y")]
    return made + made[:7] + odd


@pytest.mark.parametrize("min_count, top, shards", [(2, 10_000, 3), (6, 5, 2), (30, 40, 1)])
def test_phrases_equal_those_of_plain_counting(spark, rows, min_count, top, shards):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = phrases.collocations(docs, min_count=min_count, top=top, shards=shards)
    assert sorted(map(tuple, got.collect())) == plain(rows, min_count, top)


def test_a_full_table_of_places_changes_no_count(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_PLACE_BITS", 3)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=3).collect())) == plain(rows, 3, 2000)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_memory_for_counting_does_not_grow_with_the_texts_of_a_batch():
    text = " ".join(random.Random(7).choices(["new", "york", "of", "the", "a"], k=250_000))
    batch = pa.record_batch({"lang": ["en"] * 12, "text": [text] * 12})
    tables = SimpleNamespace(value=[np.zeros(1 << 16, np.uint8) for _ in range(4)])
    tracemalloc.start()
    try:
        blocks = list(phrases.count_places(iter([batch]), 0, tables, 3, 30))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert blocks and most < 100_000_000
