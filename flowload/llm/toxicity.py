"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import Callable, Iterable, Iterator, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh3_64_intdigest

from flowload.llm.tables import prepare_workers, received, sent_to_workers, stored, text_slices

# Labelled rows that serve as examples, at most; chosen by a hash of the identifier.
MAX_EXAMPLES = 20_000
# Terms of the index, at most, and the log-likelihood ratio with the label that each must reach.
MAX_TERMS, MIN_RATIO = 4096, 15.0
# Besides whole words, the first letters of longer words are terms, which finds inflected forms.
PREFIXES = (4, 5)
# A task forgets the terms of the words it met when they are more than this.
REMEMBERED_WORDS = 200_000
BLOCK = 64
# Blocks that are opened before the others are compared with what they gave.
FIRST_BLOCKS = 8
NEIGHBOURS = 15
# Bounds and cosines are sums in different orders; differences up to this are rounding.
ROUNDING = 1e-9
# Similarity of one more voter, which has the share of toxic texts among examples without terms.
PRIOR_VOTE = 0.1
# Words in more than this share of the examples are compared by a matrix product, the others by postings.
FREQUENT = 0.05
TEXTS_AT_ONCE = 64
# Words whose postings are read at a time.
WORDS_AT_ONCE = 5_000
# Added to the distance of neighbours by all words, so that equal texts have a finite vote.
LEAST_DISTANCE = 0.01

_WORDS = re.compile(r"\w+").findall


class TermsOfWords(dict):
    """Terms of every word met so far: the word itself and its beginnings (``idio*``), or, with a
    vocabulary, the numbers of those that it holds."""

    def __init__(self, vocabulary: Optional[dict[str, int]] = None):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> tuple:
        found = (word, *[word[:n] + "*" for n in PREFIXES if len(word) > n])
        if self.vocabulary is not None:
            found = tuple(self.vocabulary[t] for t in found if t in self.vocabulary)
        self[word] = found
        return found

    def count(self, text: Optional[str]) -> Counter:
        """How often each term occurs in the lower-cased text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found: Counter = Counter()
        for word, count in Counter(_WORDS((text or "").lower())).items():
            for term in self[word]:
                found[term] += count
        return found

    def distinct(self, text: Optional[str]) -> set:
        """The terms of the lower-cased text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return set(chain.from_iterable(map(self.__getitem__, set(_WORDS((text or "").lower())))))


def marking_terms(examples: DataFrame) -> list[str]:
    """Terms that are clearly more frequent in toxic examples than in others (columns ``body``,
    ``toxic``), by the log-likelihood ratio over all examples; strongest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = TermsOfWords()
        for batch in batches:
            both = (Counter(), Counter())
            labels = iter(batch.column(1).to_pylist())
            for part in text_slices(batch.column(0)):
                for text, toxic in zip(part, labels):
                    both[toxic].update(terms.distinct(text))
            names = list(both[0].keys() | both[1].keys())
            yield pa.record_batch([pa.array(names, pa.string()), pa.array([both[1][t] for t in names], pa.int64()),
                                   pa.array([both[0][t] for t in names], pa.int64())], names=["term", "bad", "good"])

    size = examples.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    if not size.bad or not size.good:
        return []
    bad_share, seen = size.bad / (size.bad + size.good), F.col("bad") + F.col("good")
    part = lambda n, share: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (seen * share))).otherwise(0)
    ratio = 2 * (part("bad", bad_share) + part("good", 1 - bad_share))
    rows = (examples.select("body", "toxic").mapInArrow(count, "term string, bad long, good long")
            .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
            .where((F.col("bad") > seen * bad_share) & (ratio >= MIN_RATIO))
            .orderBy(ratio.desc(), "term").limit(MAX_TERMS).select("term").collect())
    return [r.term for r in rows]


def word_counts(text: Optional[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words of the lower-cased text, and how often each occurs."""
    found = Counter(_WORDS((text or "").lower()))
    return (np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64),
            np.fromiter(found.values(), np.int64, len(found)))


class WordIndex:
    """TF-IDF vectors of the examples over all their words, for texts without a marking term.

    ``words`` are hashes, ascending. A frequent word has a row in ``matrix`` (its number is in
    ``rows``, -1 for others); the postings of any other, an example and its weight, begin at ``first``.
    """

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, parts: Callable[[], Iterable[tuple[np.ndarray, ...]]]):
        """``parts`` gives the postings, some words at a time, and is called twice: the words, in how
        many examples each is, these examples, and how often they have the word. So the vectors are
        put in their places at once, and a worker never holds more than them."""
        self.ids, self.toxic, squares = ids, toxic, np.zeros(len(ids))
        words, frequencies = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for own, frequency, examples, counts in parts():
            squares += np.bincount(examples, self.weights_of(frequency, counts) ** 2, minlength=len(ids))
            words.append(own.copy())
            frequencies.append(frequency)
        self.words, frequency, lengths = np.concatenate(words), np.concatenate(frequencies), np.sqrt(squares)
        self.idf, frequent = self.rarity(frequency), frequency > FREQUENT * len(ids)
        self.rows = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.first = np.append(0, np.cumsum(np.where(frequent, 0, frequency)))
        self.examples, self.weights = np.empty(self.first[-1], np.int32), np.empty(self.first[-1])
        self.matrix, start = np.zeros((int(frequent.sum()), len(ids))), 0
        for own, frequency, examples, counts in parts():
            weights = self.weights_of(frequency, counts) / lengths[examples]
            row, (first, last) = np.repeat(self.rows[start:start + len(own)], frequency), self.first[[start, start + len(own)]]
            self.examples[first:last], self.weights[first:last] = examples[row < 0], weights[row < 0]
            self.matrix[row[row >= 0], examples[row >= 0]] = weights[row >= 0]
            start += len(own)

    def rarity(self, frequency: np.ndarray) -> np.ndarray:
        """Inverse document frequency of words that are in so many examples."""
        return np.log((len(self.ids) + 1) / (frequency + 1)) + 1

    def weights_of(self, frequency: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of postings, before the vectors are scaled to length 1."""
        return (1 + np.log(counts)) * np.repeat(self.rarity(frequency), frequency)

    def cosines(self, texts: list[str]) -> np.ndarray:
        """Cosine of every text with every example; words that no example has are left out."""
        frequent, rest = np.zeros((len(texts), len(self.matrix))), np.zeros((len(texts), len(self.ids)))
        for i, text in enumerate(texts):
            hashes, counts = word_counts(text)
            found = np.searchsorted(self.words, hashes)
            known = np.flatnonzero(self.words[np.minimum(found, len(self.words) - 1)] == hashes) if len(self.words) else []
            if not len(known):
                continue
            found = found[known]
            weights, row = weigh(found, counts[known], self.idf), self.rows[found]
            frequent[i, row[row >= 0]] = weights[row >= 0]
            found, weights = found[row < 0], weights[row < 0]
            sizes = self.first[found + 1] - self.first[found]
            postings = np.repeat(self.first[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            rest[i] = np.bincount(self.examples[postings], self.weights[postings] * np.repeat(weights, sizes),
                                  minlength=len(self.ids))
        return rest + frequent @ self.matrix

    def scores(self, texts: list[str], base: float) -> Iterator[tuple[float, list[tuple[int, float]]]]:
        """Share of toxic votes, and the voters. All texts share common words, so a vote weighs the
        inverse square of its distance: an equal text outweighs many that are merely alike."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            for cosines in self.cosines(texts[start:start + TEXTS_AT_ONCE]):
                hits = np.flatnonzero((cosines > 0) & (cosines >= last_neighbour(cosines)))
                best = hits[np.lexsort([hits, -cosines[hits]])[:NEIGHBOURS]]
                votes = cosines[best] / (np.maximum(1 - cosines[best], 0) + LEAST_DISTANCE) ** 2
                yield (float((votes @ self.toxic[best] + PRIOR_VOTE * base) / (votes.sum() + PRIOR_VOTE)),
                       list(zip(self.ids[best].tolist(), cosines[best].tolist())))


@lru_cache(maxsize=1)
def word_index(examples: tuple[str, ...], postings: tuple[str, ...]) -> WordIndex:
    """In a worker: the index from the files of ``index_words``, built once."""
    heads = received(examples).sort_by("example")

    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for name in postings:
            for part in received((name,)).to_batches(WORDS_AT_ONCE):
                found = part["examples"]
                yield (part["word"].to_numpy(), found.value_lengths().to_numpy().astype(np.int64),
                       found.flatten().to_numpy(), part["counts"].flatten().to_numpy())

    index = WordIndex(heads["id"].to_numpy(), heads["toxic"].to_numpy(), parts)
    pa.default_memory_pool().release_unused()
    return index


def index_words(examples: DataFrame, vocabulary: list[str]) -> tuple[tuple[tuple[str, ...], tuple[str, ...]], float]:
    """Index of all examples (columns ``id``, ``body``, ``toxic``) by all their words, and the share
    of toxic ones among those without a term of the vocabulary.

    Spark sorts the postings and brings them to the workers as files, whose names are returned for
    ``word_index``. The driver holds none of them.
    """
    known = TermsOfWords({term: i for i, term in enumerate(vocabulary)})

    @F.arrow_udf("struct<plain:boolean,words:array<long>,counts:array<long>>")
    def count(texts: pa.Array) -> pa.Array:
        rows = [(not known.distinct(text), *word_counts(text)) for part in text_slices(texts) for text in part]
        lists = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array([p for p, *_ in rows], pa.bool_()), pa.array([w for _, w, _ in rows], lists),
                                           pa.array([n for *_, n in rows], lists)], ["plain", "words", "counts"])

    own = stored(examples.select("id", "toxic", count("body").alias("own"))
                 .select(F.monotonically_increasing_id().alias("row"), "id", "toxic", "own.*"), "example-words")
    # Without their words, the examples are few and small.
    numbered = own.select("row", "id", "toxic", (F.row_number().over(Window.orderBy("id", "row")) - 1).alias("example"))
    postings = (own.select("row", F.explode(F.arrays_zip("words", "counts")).alias("own"))
                .join(F.broadcast(numbered.select("row", "example")), "row")
                .groupBy(F.col("own.words").alias("word"))
                .agg(F.sort_array(F.collect_list(F.struct("example", F.col("own.counts").alias("count")))).alias("found"))
                .select("word", F.col("found.example").alias("examples"), F.col("found.count").alias("counts")).orderBy("word"))
    plain = own.where("plain").agg(F.avg("toxic")).first()[0]
    return (sent_to_workers(numbered, "examples-of-words"), sent_to_workers(postings, "word-postings")), plain or 0.0


VOTE = "score:double,evidence:array<struct<id:long,similarity:double>>"


def vote_columns(scored: list[tuple[float, list[tuple[int, float]]]]) -> list[pa.Array]:
    """Scores and voters as the columns of ``VOTE``."""
    voters = pa.list_(pa.struct([("id", pa.int64()), ("similarity", pa.float64())]))
    return [pa.array([s for s, _ in scored], pa.float64()),
            pa.array([[{"id": i, "similarity": c} for i, c in v] for _, v in scored], voters)]


def term_vectors(docs: DataFrame, vocabulary: list[str], text_col: str, name: str,
                 words: tuple[tuple[str, ...], tuple[str, ...]], base: float) -> DataFrame:
    """``docs`` with the terms of the vocabulary (numbers, ascending) in each whole text and their
    counts; texts without any have the vote of their neighbours by all words."""
    known = TermsOfWords({term: i for i, term in enumerate(vocabulary)})

    @F.arrow_udf(f"struct<terms:array<int>,counts:array<int>,{VOTE}>")
    def vectors(texts: pa.Array) -> pa.Array:
        rows, scored, index = [], [], word_index(*words)
        for part in text_slices(texts):
            own = [sorted(known.count(text).items()) for text in part]
            votes = index.scores([text for text, terms in zip(part, own) if not terms], base)
            scored += [(None, []) if terms else next(votes) for terms in own]
            rows += own
        lists = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array([[t for t, _ in r] for r in rows], lists),
                                           pa.array([[n for _, n in r] for r in rows], lists), *vote_columns(scored)],
                                          ["terms", "counts", "score", "evidence"])

    return docs.withColumn(name, vectors(F.col(text_col)))


@dataclass
class ExampleIndex:
    """Block-max inverted index of the examples' TF-IDF vectors, each of length 1.

    Postings are sorted by term and example; examples that share their heaviest term stand in the
    same blocks. ``tops`` holds the largest weight of every term in every block, ``first`` the place
    of the first posting of that term and block.
    """

    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    first: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    tops: np.ndarray
    base: float

    @classmethod
    def build(cls, rows: list[tuple], idf: np.ndarray, base: float) -> "ExampleIndex":
        """``rows``: identifier, toxic (0 or 1), term numbers and counts of every example."""
        vectors = [(i, y, np.array(t), weigh(np.array(t), np.array(n), idf)) for i, y, t, n in rows]
        vectors.sort(key=lambda v: (v[2][v[3].argmax()], -v[3].max(), v[0]))
        term = np.concatenate([v[2] for v in vectors] or [np.empty(0, int)]).astype(int)
        example = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors])
        weight = np.concatenate([v[3] for v in vectors] or [np.empty(0)])
        order = np.lexsort([example, term])
        tops = np.zeros((len(idf), -(-len(vectors) // BLOCK)))
        np.maximum.at(tops, (term, example // BLOCK), weight)
        blocks = tops.shape[1]
        cells = np.arange(len(idf))[:, None] * (blocks + 1) + np.arange(blocks + 1)
        first = np.searchsorted((term * (blocks + 1) + example // BLOCK)[order], cells).astype(np.int32)
        return cls(idf, np.array([v[0] for v in vectors], np.int64), np.array([v[1] for v in vectors], np.int64),
                   first, example[order], weight[order], tops, base)

    def cosines(self, found: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines of all examples; those outside ``blocks`` get 0."""
        starts = self.first[found[:, None], blocks]
        sizes = self.first[found[:, None], blocks + 1] - starts
        flat = sizes.ravel()
        postings = np.repeat(starts.ravel() - np.cumsum(flat) + flat, flat) + np.arange(flat.sum())
        return np.bincount(self.examples[postings], self.weights[postings] * np.repeat(weights, sizes.sum(axis=1)),
                           minlength=len(self.ids))

    def nearest(self, found: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``NEIGHBOURS`` most similar examples and their exact cosines, most similar first.

        The blocks that could hold the most similarity are opened first; then all others that could
        hold more than the last neighbour found there.
        """
        bounds = weights @ self.tops[found]
        leading = np.zeros(len(bounds), bool)
        leading[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        cosines = self.cosines(found, weights, np.flatnonzero(leading))
        others = np.flatnonzero(~leading & (bounds > 0) & (bounds >= last_neighbour(cosines) - ROUNDING))
        if len(others):
            cosines += self.cosines(found, weights, others)
        hits = np.flatnonzero((cosines > 0) & (cosines >= last_neighbour(cosines)))
        best = hits[np.lexsort([hits, -cosines[hits]])[:NEIGHBOURS]]
        return best, cosines[best]

    def score(self, found: list[int], counts: list[int]) -> tuple[float, list[tuple[int, float]]]:
        """Share of toxic votes, each weighing its similarity, and the voters."""
        if not found:
            return self.base, []
        best, cosines = self.nearest(np.array(found), weigh(np.array(found), np.array(counts), self.idf))
        votes = float(cosines @ self.toxic[best]) + PRIOR_VOTE * self.base
        return votes / (float(cosines.sum()) + PRIOR_VOTE), list(zip(self.ids[best].tolist(), cosines.tolist()))


def last_neighbour(cosines: np.ndarray) -> float:
    """The similarity that the last of the ``NEIGHBOURS`` most similar examples has, or 0."""
    similar = cosines[cosines > 0]
    return float(np.partition(similar, -NEIGHBOURS)[-NEIGHBOURS]) if len(similar) >= NEIGHBOURS else 0.0


def weigh(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights, scaled to length 1."""
    weights = (1 + np.log(counts)) * idf[found]
    return weights / np.sqrt(weights @ weights)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic") -> DataFrame:
    """Score every row by its nearest labelled examples.

    The neighbours are searched over the terms that mark toxic examples, or over all words for a
    text without such a term. ``labels`` has the identifiers to learn from and their label, 0 or 1; other labels and labels
    without a document are left out. Returns identifier, ``score`` (0 to 1), ``predicted`` (1 from
    0.5) and ``evidence`` (the voting examples with their similarity). Only the text decides: a null
    or empty text, like any other that shares no word with an example, gets the share of toxic texts
    among examples without a marking term, or 0.

    At most ``MAX_EXAMPLES`` labelled rows are used; document frequencies of marking
    terms come from all rows, those of all words from the examples.
    """
    prepare_workers(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    chosen = stored(chosen, "examples")
    texts = rows.join(F.broadcast(chosen), "id")
    vocabulary = marking_terms(texts.select("body", "toxic"))
    words, plain = index_words(texts, vocabulary)
    found = stored(term_vectors(rows, vocabulary, "body", "found", words, plain).select("id", "found.*"), "term-vectors")

    frequency = np.zeros(len(vocabulary))
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r.term] = r["count"]
    idf = np.log((found.count() + 1) / (frequency + 1)) + 1
    examples = found.join(F.broadcast(chosen), "id")
    index = ExampleIndex.build([tuple(r) for r in examples.where(F.size("terms") > 0)
                               .select("id", "toxic", "terms", "counts").collect()], idf, plain)

    @F.arrow_udf(f"struct<{VOTE}>")
    def vote(own_terms: pa.Array, counts: pa.Array) -> pa.Array:
        scored = [index.score(t, n) for t, n in zip(own_terms.to_pylist(), counts.to_pylist())]
        return pa.StructArray.from_arrays(vote_columns(scored), ["score", "evidence"])

    own = F.struct("score", "evidence")
    scored = (found.withColumn("by_terms", vote("terms", "counts"))
              .withColumn("vote", F.when(F.size("terms") == 0, own).otherwise(F.col("by_terms"))))
    return scored.select(F.col("id").alias(id_col), "vote.score", (F.col("vote.score") >= 0.5).cast("int").alias("predicted"),
                         "vote.evidence")
