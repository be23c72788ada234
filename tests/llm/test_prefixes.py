"""The tree of conversation beginnings against one made of plain dictionaries."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowload.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, key string, side int"


def plain(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns, *_ in rows:
        if conv is not None:
            way = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or [])
            for depth in range(len(way) + 1):
                members[way[:depth]].append(conv)
            ends[way].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, convs in members.items())


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: few different ones, so that many conversations begin alike."""
    draw = random.Random(3)
    turns = [("user", "hi"), ("user", "hé 日本"), ("assistant", "hi"), ("", "user"), ("user", None), (None, "x"), None]
    made = [(i, draw.choices(turns, range(7, 0, -1), k=draw.randrange(7)), "k", 1) for i in range(300)]
    copies = [(1000 + i, [("user", "the same")] * 3, None, None) for i in range(150)]
    return made + copies + made[:20] + [(7000, None, None, 1), (7001, [], "k", 1), (None, [("user", "hi")], "k", 1),
                                        (7002, [("user", "hi")] * 900, "k", 1), (7003, [("user", "hi")] * 901, "k", 1)]


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_nodes_equal_those_of_plain_dictionaries(spark, rows, shard_turns):
    nodes = prefixes.prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(3), shard_turns=shard_turns).collect()
    assert sorted(tuple(-1 if v is None else v for v in node) for node in nodes) == plain(rows)


def test_no_conversations_have_no_nodes(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_closing_parentheses_are_found_across_blocks(seed):
    draw = random.Random(seed)
    steps, opened, want = [], [], {}
    while len(steps) < 5000 or opened:
        if not opened or len(steps) < 5000 and draw.random() < (0.5, 0.9, 0.3, 0.55, 0.99)[seed]:
            opened.append(len(steps))
            steps.append(1)
        else:
            want[opened.pop()] = len(steps)
            steps.append(-1)
    steps = np.array([1, *steps, -1], np.int8)
    opens = np.flatnonzero(steps == 1)
    got = prefixes.Parentheses(steps).find_close(opens)
    assert got[0] == len(steps) - 1 and {o - 1: c - 1 for o, c in zip(opens[1:].tolist(), got[1:].tolist())} == want
