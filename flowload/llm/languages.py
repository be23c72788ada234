"""Language proportions of documents: a mixture of n-gram models fitted by expectation-maximisation."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from typing import Iterator, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowload.llm.tables import prepare_workers, text_slices

# Letter trigrams are hashed into 2 ** FEATURE_BITS features.
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
SMOOTHING = 0.5
EM_ROUNDS = 10
# Log-likelihood for each trigram of a text that one more language must gain, besides half the
# logarithm of their number: text in one language gains a little from any second model.
GAIN_PER_TRIGRAM = 0.02
NO_LETTERS = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def trigram_counts(text: Optional[str]) -> np.ndarray:
    """Counts of the hashed letter trigrams of the lower-cased text, word edges included."""
    text = text or ""
    if not any(map(str.isalpha, text)):
        return np.zeros(FEATURES, np.int64)
    codes = np.frombuffer(f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le"), np.uint32)
    mixed = codes[:-2] * _MIX[0] ^ codes[1:-1] * _MIX[1] ^ codes[2:] * _MIX[2]
    return np.bincount((mixed * _MIX[0]) >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)


@dataclass
class LanguageModel:
    """Feature probabilities, one row per language."""

    names: list[str]
    probabilities: np.ndarray


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled text by language; rows without label or text add nothing.

    Each task sums its texts into one vector of fixed size per language, so what is shuffled and
    collected depends on the number of languages and not on the texts.
    """
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(FEATURES, np.int64))
        for batch in batches:
            langs = iter(batch.column(1).to_pylist())
            for texts in text_slices(batch.column(0)):
                for text, lang in zip(texts, langs):
                    sums[lang] += trigram_counts(text)
        for lang, seen in sums.items():
            used = np.flatnonzero(seen)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), used, seen[used]],
                                  names=["lang", "feature", "seen"])

    counts = (docs.where(F.col(lang_col).isNotNull()).select(text_col, lang_col)
              .mapInArrow(count, "lang string, feature long, seen long")
              .groupBy("lang", "feature").agg(F.sum("seen").alias("seen")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), FEATURES), SMOOTHING)
    table[np.searchsorted(names, counts["lang"]), counts["feature"]] += counts["seen"]
    return LanguageModel(names, (table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _maximise(likely: np.ndarray, seen: np.ndarray, doc: np.ndarray, starts: np.ndarray,
              shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from ``shares`` (languages x documents); a share of 0 stays 0.
    Returns the fitted shares and the log-likelihood of every document."""
    total = np.add.reduceat(seen, starts)
    for _ in range(EM_ROUNDS):
        weighted = shares[:, doc] * likely
        weighted *= seen / weighted.sum(axis=0)
        shares = np.add.reduceat(weighted, starts, axis=1) / total
    return shares, np.add.reduceat(seen * np.log((shares[:, doc] * likely).sum(axis=0)), starts)


def mixtures(model: LanguageModel, counts: list[np.ndarray]) -> np.ndarray:
    """Language shares of texts given by their (non-zero) trigram counts, one row per text.

    The single likeliest language is taken unless a mixture gains more than the penalty for each
    language it adds; sets of two and more languages are tried in the order of their shares in the
    mixture of all languages.
    """
    features = [np.flatnonzero(c) for c in counts]
    sizes = np.array([len(f) for f in features])
    doc, starts = np.repeat(np.arange(len(counts)), sizes), np.cumsum(sizes) - sizes
    seen = np.concatenate([c[f] for c, f in zip(counts, features)]).astype(np.float32)
    likely = model.probabilities[:, np.concatenate(features)]
    languages = len(model.names)

    alone = np.add.reduceat(seen * np.log(likely), starts, axis=1)
    best = np.eye(languages, dtype=np.float32)[alone.argmax(axis=0)].T
    value = alone.max(axis=0)
    total = np.add.reduceat(seen, starts)
    penalty = 0.5 * np.log(total) + GAIN_PER_TRIGRAM * total
    even = np.full((languages, len(counts)), 1 / languages, np.float32)
    everything, reach = _maximise(likely, seen, doc, starts, even)
    rank = (-everything).argsort(axis=0).argsort(axis=0)
    for size in range(2, languages + 1):
        open_docs = np.flatnonzero(reach - penalty * (size - 1) > value)
        if not len(open_docs):
            break
        rows = np.isin(doc, open_docs)
        own_sizes = sizes[open_docs]
        shares = ((rank[:, open_docs] < size) / size).astype(np.float32)
        shares, found = _maximise(likely[:, rows], seen[rows], np.repeat(np.arange(len(open_docs)), own_sizes),
                                  np.cumsum(own_sizes) - own_sizes, shares)
        found = found - penalty[open_docs] * (size - 1)
        better = found > value[open_docs]
        best[:, open_docs[better]] = shares[:, better]
        value[open_docs[better]] = found[better]
    return best.T


def with_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                   name: str = "languages") -> DataFrame:
    """``docs`` with a struct: ``lang`` (largest share), ``share`` (0 to 1) and ``mixture`` (the
    share of every language found).

    Only the text is read. A null text, a text without letters, or a model without languages gives
    ``und``, share 0 and an empty mixture.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("struct<lang:string,share:double,mixture:map<string,double>>")
    def identify(texts: pa.Array) -> pa.Array:
        langs, shares, found = [], [], []
        for part in text_slices(texts):
            counts = [trigram_counts(t) for t in part]
            known = [i for i, c in enumerate(counts) if c.any() and model.names]
            table = dict(zip(known, mixtures(model, [counts[i] for i in known]))) if known else {}
            for i in range(len(part)):
                own = {n: float(s) for n, s in zip(model.names, table.get(i, ())) if s > 0}
                top = max(own, key=own.get, default=NO_LETTERS)
                langs.append(top)
                shares.append(min(own.get(top, 0.0), 1.0))
                found.append(list(own.items()))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(shares, pa.float64()),
             pa.array(found, pa.map_(pa.string(), pa.float64()))], ["lang", "share", "mixture"])

    return docs.withColumn(name, identify(F.col(text_col)))
