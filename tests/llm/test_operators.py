"""The text operators against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from flowload.llm import (bytepairs, components, exact, languages, packing, passages, quality, sharding, simhash,
                          substrings, toxicity)

SCHEMA = "doc_id long, text string, lang string, row string, size long"
WORDS = "the river runs past old stone mills while farmers carry bright copper lamps toward distant hills".split()


def prose(seed, words):
    draw = random.Random(seed)
    text = " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))
    return ". ".join(text[i:i + 70] for i in range(0, len(text), 70)) + "."


@pytest.fixture(scope="module")
def rows():
    shared = prose("shared", 60)
    texts = [None, "", "  \n", "a", prose(1, 80), prose(1, 80), prose(2, 400), "x " + shared + " y", shared,
             prose(3, 30) + " " + shared, "ab" * 300, "naïve café 日本語 🙂 " * 9, prose(1, 80) + " end"]
    made = [(i, t, "en", "clash", 7) for i, t in enumerate(texts)]
    return made + [made[4], (None, "no identifier", None, None, None), (None, "no identifier", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_take_the_smallest_node_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(5, i) for i in range(50, 60)] + [(7, 7), (None, 3), (50, 5)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert got == {**{i: 20 for i in range(20, 41)}, 5: 5, **{i: 5 for i in range(50, 60)}}


def test_near_fingerprints_connect_what_all_pairs_connect(spark):
    draw = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = draw.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in draw.sample(range(64), n)) for n in (0, 1, 2, 3, 3, 4)}
        prints.add(base ^ 0b111)  # all differing bits in one block
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "p long")
    found = simhash.near_fingerprints(frame, "p").collect()

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = {p: low if r == high else r for p, r in root.items()}
        return root

    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert groups((r.a % 2**64, r.b % 2**64) for r in found) == groups(every)


def test_simhash_groups_keep_every_row(docs, rows, nothing):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    blank = {r.component_id for r in got if r.doc_id in (0, 1, 2)}
    assert blank == {0} and {r.fingerprint for r in got if r.doc_id == 1} == {"0" * 16}
    assert {r.component_id for r in got if r.doc_id in (4, 5)} == {4}
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, rows, nothing, keep, best, monkeypatch):
    monkeypatch.setattr(exact, "SLICE_COPIES", 1)  # every copied text is dealt over slices
    got = exact.with_copies(docs, keep=keep).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    assert len(got) == len(rows)
    for r in got:
        ids = groups[r.body]
        assert (r.group_size, r.keep_id) == (len(ids), best([i for i in ids if i is not None], default=None))
        assert r.text_sha256 == hashlib.sha256(r.body.encode()).hexdigest()
    kept = exact.drop_copies(docs, keep=keep)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact.drop_copies(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, docs, rows, nothing):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    got = sharding.shard_documents(many, 6).toPandas()
    loads = got.groupby("shard")["size"].sum()
    assert len(loads) == 6 and loads.max() - loads.min() < 0.05 * loads.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["position"])
    assert sharding.shard_documents(docs, 4).count() == len(rows)
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_a_new_shard_only_receives_slots():
    sizes = {(s, s % sharding.CELLS): 10 + s % 7 for s in range(sharding.SLOTS)}
    old = sharding.place_slots(sizes, 4)
    new = sharding.place_slots(sizes, 5, old)
    assert all(a == b or b == [4] for a, b in zip(old, new))
    received = sum(size for (slot, _), size in sizes.items() if new[slot] == [4])
    assert received == pytest.approx(sum(sizes.values()) / 5, rel=0.05)


def test_languages_of_pure_and_mixed_texts(spark, docs, nothing):
    kinds = {"aa": "bado gidu lomen", "zz": "qvixt jzork wyxq"}
    train = spark.createDataFrame([(f"{w} " * 30, lang) for lang, words in kinds.items() for w in words.split()] + [("x", None)],
                                  "text string, lang string")
    model = languages.fit(train)
    texts = ["bado gidu " * 20, "qvixt wyxq " * 20, "bado lomen " * 30 + "jzork qvixt " * 30, "12 !", None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.languages for r in languages.with_languages(frame, model).orderBy("i").collect()]
    assert [r.lang for r in got[:2]] == ["aa", "zz"] and [r.lang for r in got[3:]] == ["und"] * 3
    assert set(got[2].mixture) == {"aa", "zz"} and 0.3 < got[2].mixture["aa"] < 0.7
    assert languages.with_languages(docs, languages.fit(nothing)).where("languages.lang != 'und'").count() == 0


def test_repeated_words_match_a_direct_count():
    words = (prose(9, 60) + " a b c d e f a b c d e g").encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality.repeated_words(words) == len(covered)


def test_boilerplate_lines_decide(spark, nothing):
    good = [(i, "\n".join(prose(i * 9 + k, 12) for k in range(5)), 1) for i in range(40)]
    bad = [(100 + i, "\n".join("HOME | LOGIN | CART | %d |" % (i * 9 + k) for k in range(5)), 0) for i in range(40)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert quality.judge(good[0][1], model)["kept"] and not quality.judge(bad[0][1], model)["kept"]
    assert not quality.judge(None, model)["kept"] and not quality.judge("few words", model)["kept"]
    assert quality.with_quality(nothing, model).count() == 0


def test_packing_is_whole_and_tight(docs, rows, nothing):
    got = packing.pack_documents(docs, size=64, with_ids=True).toPandas()
    fills = got.groupby("sequence_id")["length"].sum()
    assert fills.max() <= 64 and len(fills) <= -(-got["length"].sum() // 64) + 1
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert (g["offset"] == g["length"].cumsum() - g["length"]).all()
    table = packing.token_ids(None, packing.TOKENIZER_FILE)
    for i, text, *_ in rows[:13]:
        own = b"".join(got[got.doc_id == i].sort_values("piece").drop_duplicates("piece")["ids"])
        assert np.frombuffer(own, "<u4").tolist() == table.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack_documents(nothing).count() == 0


def test_packing_moves_no_ids_through_its_groups(docs):
    plan = packing.pack_documents(docs, size=64, with_ids=True)._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "FlatMapGroupsInPandas" in line]
    assert groups and not any(re.search(r"\bids#", line) for line in groups)


def test_token_ids_are_those_of_the_tokenizer():
    table, draw = packing.token_ids(None, packing.TOKENIZER_FILE), random.Random(5)
    odd = ["", " ", "a" * 5000, "It's WE'LL i'D 'tis", "</w> a</w>", "<|endoftext|>", "\x1c\x1d\x85\xa0", "½²³ ªº µ", "a\0b",
           "ΟΔΟΣ İ", "e\u0301", "“so” – 東京", "\u00c9COLE"]
    odd += ["".join(chr(draw.choice([draw.randrange(256), draw.randrange(97, 123)])) for _ in range(40)) for _ in range(500)]
    for text in odd:
        assert table.of(text).tolist() == table.tokenizer.encode(text, add_special_tokens=False).ids


def test_local_search_empties_bins():
    assert len(packing.improve([6, 6, 4, 4, 5, 5], [[0], [1], [2, 3], [4, 5]], 10)) == 3
    draw = random.Random(3)
    for lengths in ([draw.randrange(1, 101) for _ in range(2000)], [100] * 5, [1] * 250, [99, 1, 1], []):
        bins = packing.improve(lengths, packing.bins_in_order(lengths, 100), 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
        assert len(bins) <= 1.02 * -(-sum(lengths) // 100)


def test_repeated_substrings_match_brute_force(docs, rows, nothing):
    got = {r.doc_id: bytes(r.kept) for r in substrings.drop_repeated_substrings(docs, length=100).collect() if r.doc_id is not None}
    seen = set()
    for i, text, *_ in rows[:13]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        assert got[i] == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert substrings.drop_repeated_substrings(nothing).count() == 0


def test_repeated_passages_go_and_offsets_stay(docs, rows, nothing):
    got = passages.drop_repeated_passages(docs)
    assert got.columns == [*docs.columns, "removed_spans"] and got.count() == len(rows)
    table = {r.doc_id: r for r in got.collect()}
    assert table[4].text == rows[4][1] and table[5].text == "" and table[0].text is None
    for r in table.values():
        if r.doc_id is not None and r.text:
            whole, at = rows[r.doc_id][1], 0
            for span in r.removed_spans:
                at += span.end - span.start
            assert len(r.text) == len(whole) - at
    assert passages.drop_repeated_passages(nothing).count() == 0


def test_passages_are_found_without_sentence_ends_and_words_match_brute_force(spark):
    draw = random.Random(5)
    words = lambda n: [draw.choice(WORDS) + str(draw.randrange(900)) for _ in range(n)]
    passage, other = words(50), words(70)
    texts = [words(40) + passage + words(9), words(30) + passage + words(30), other + words(5), words(3) + other[8:28],
             other[9:28] + words(8), words(25) * 3, ["again"] * 90, passage[:30] + other[:30], words(60)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text.split() for r in passages.drop_repeated_passages(table).collect()}
    first = {}
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - 19):
            doc, place = first.setdefault(tuple(text[k:k + 20]), (i, k))
            if doc != i or k >= place + 20:
                gone |= set(range(k, k + 20))
        assert got[i] == [w for k, w in enumerate(text) if k not in gone]
    assert len(got[1]) == 60 and len(got[3]) == 3 and len(got[4]) == 27 and len(got[5]) == 25 and got[7] == []


def test_later_copies_of_whole_lines_go(spark):
    texts = ["first words here.\nOne short notice.\nand more", "other start\n\none  short notice.\n  last line of it",
             "inside: One short notice. It stays", "yes\nand more\nend"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in passages.drop_repeated_passages(table).collect()}
    assert got == {0: texts[0], 1: "other start\n\n  last line of it", 2: texts[2], 3: texts[3]}


def test_byte_pairs_equal_the_published_tokeniser(docs, nothing):
    table = bytepairs.vocabulary(None)
    other = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=table.ranks, special_tokens={})
    for r in bytepairs.with_decoded(bytepairs.with_token_ids(docs)).collect():
        assert r.ids == other.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    draw = random.Random(1)
    for _ in range(300):
        text = "".join(draw.choice("aabc é×²🙂\n  .,1'st") for _ in range(draw.randrange(80)))
        assert table.encode(text).tolist() == other.encode_ordinary(text)
    assert bytepairs.with_token_ids(nothing).count() == 0


def test_lists_of_ids_are_decoded_at_once():
    table = bytepairs.vocabulary(None)
    texts = ["old stone mills", "", "naïve 🙂"]
    lists = pa.array([[1], *[table.encode(t).tolist() for t in texts], None], pa.list_(pa.int32()))[1:]
    assert table.decode(lists).to_pylist() == [*[t.encode() for t in texts], b""]
    with pytest.raises((ValueError, pa.ArrowException, IndexError)):
        table.decode(pa.array([[10**6]], pa.list_(pa.int32())))


def test_toxic_examples_vote_and_search_is_exact(spark, nothing):
    # The insults are made up for the test.
    texts = [(i, prose(i, 20) + (" grumblewort snarkface" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    table = spark.createDataFrame(texts + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(table, table.where("doc_id < 60")).collect()}
    assert len(got) == 82 and all(got[i].predicted == y for i, _, y in texts) and got[900].score < 0.5
    assert toxicity.toxicity(nothing, nothing.withColumn("toxic", F.lit(1))).count() == 0

    draw = np.random.default_rng(3)
    vectors = [(i, i % 2, sorted(draw.choice(30, 4, replace=False).tolist()), [1, 2, 1, 3]) for i in range(500)]
    index = toxicity.ExampleIndex.build(vectors, np.ones(30), 0.1)
    dense = np.zeros((500, 30))
    for i, _, t, n in vectors:
        dense[i, t] = toxicity.weigh(np.array(t), np.array(n), np.ones(30))
    best, cosines = index.nearest(np.array([1, 5, 9]), np.array([0.6, 0.64, 0.48]))
    assert np.allclose(cosines, np.sort(dense[:, [1, 5, 9]] @ [0.6, 0.64, 0.48])[::-1][:toxicity.NEIGHBOURS])


def test_word_index_holds_every_weight_once_and_its_cosines_are_exact():
    draw = np.random.default_rng(4)
    texts = [" ".join(["the", *draw.choice(WORDS, 3), f"w{draw.integers(40)}"]) for _ in range(100)]
    postings = {}
    for i, text in enumerate(texts):
        for word, count in zip(*toxicity.word_counts(text)):
            postings.setdefault(int(word), []).append((i, int(count)))
    words = sorted(postings)

    def parts():
        for own in (words[:9], words[9:]):
            found = [p for w in own for p in postings[w]]
            yield (np.array(own), np.array([len(postings[w]) for w in own]), np.array([i for i, _ in found], np.int32),
                   np.array([n for _, n in found]))

    index = toxicity.WordIndex(np.arange(100), np.zeros(100, np.int32), parts)
    rare = [w for w in words if len(postings[w]) <= toxicity.FREQUENT * 100]
    assert 0 < len(rare) < len(words) and len(index.weights) == sum(len(postings[w]) for w in rare)
    dense = np.zeros((100, len(words)))
    for k, word in enumerate(words):
        for i, count in postings[word]:
            dense[i, k] = (1 + np.log(count)) * (np.log(101 / (len(postings[word]) + 1)) + 1)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    assert np.allclose(index.cosines(texts), dense @ dense.T)


def test_copy_of_a_toxic_example_without_marking_terms_is_toxic(spark):
    # The labels are made up for the test; one toxic text has only common words.
    texts = [(i, prose(i, 40), int(i == 7)) for i in range(60)] + [(100, prose(7, 40), None), (101, prose(8, 40), None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(table, table.where("doc_id < 60")).collect()}
    assert got[100].predicted == 1 and got[100].evidence[0].id == 7 and got[101].predicted == 0
    assert abs(got[100].evidence[0].similarity - 1) < 1e-9


def test_pipeline_stages_return_the_columns_of_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    done = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, done, source)
        assert done.columns == docs.columns
        done = done.checkpoint()
    assert 0 < done.count() < docs.count()
    assert corpus_pipeline.pack_sequences(spark, done, source).select("doc_id").distinct().count() == done.count()
