"""Quality rules: repetition limits, and lines labelled content or boilerplate by a linear-chain CRF."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowload.llm.tables import prepare_workers, text_slices

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20
# A document stays if at least this share of its characters is in content lines.
MIN_CONTENT = 0.5

FEATURES = ("bias", "symbols", "exclaimed", "capitals", "sentence end", "short", "repeated words", "seen before")
CONTENT, BOILERPLATE = 0, 1
# Labelled documents that the model is fitted on, at most; chosen by a hash of the identifier.
MAX_LABELLED = 6000
# For fitting, texts are cut into sequences of so many lines, of which at most MAX_SEQUENCES are
# used; chosen by a hash of identifier and place, so every part of a long text can be among them.
FITTED_LINES = 64
MAX_SEQUENCES = 8000
FIT_STEPS = 150
STEP_SIZE = 0.3
SHRINKAGE = 1e-3

REPORT = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
          "base_failed:boolean,content_share:double,kept:boolean>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice, first occurrences included."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(windows) + i]
        windows ^= windows >> np.uint64(29)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def split_lines(text: str) -> list[str]:
    """The lines that have a word."""
    return [line for line in text.split("\n") if line.strip(WHITE)]


def line_features(lines: list[str]) -> np.ndarray:
    """One row of ``FEATURES``, each from 0 to 1, for every line."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        words = line.split()
        n = len(words) or 1
        rows.append((1.0, min(1.0, 3 * sum(map(line.count, SYMBOLS)) / n), min(1.0, line.count("!") / n),
                     line.isupper(), line.rstrip()[-1:] in ".!?", n < 4, 1 - len(set(words)) / n, line in seen))
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


@dataclass
class LineModel:
    """Weights of the boilerplate label (content scores 0) and scores of label changes."""

    weights: np.ndarray
    steps: np.ndarray

    def labels(self, features: np.ndarray) -> list[int]:
        """The likeliest label sequence, by Viterbi decoding."""
        (cc, cb), (bc, bb) = self.steps.tolist()
        content, boiler, back = 0.0, 0.0, []
        for score in (features @ self.weights).tolist():
            from_content, from_boiler = content + cb, boiler + bb
            back.append((content + cc < boiler + bc, from_content < from_boiler))
            content = max(content + cc, boiler + bc)
            boiler = max(from_content, from_boiler) + score
        label, found = int(boiler > content), []
        for came in reversed(back):
            found.append(label)
            label = int(came[label])
        return found[::-1]


def _fit(features: np.ndarray, labels: np.ndarray, real: np.ndarray, chained: bool) -> LineModel:
    """Maximum conditional likelihood by gradient ascent with forward-backward expectations.

    Arrays are (sequence, line, ...); ``real`` marks lines that are not padding.
    """
    sequences, length, _ = features.shape
    weights, steps = np.zeros(features.shape[2]), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(steps)]
    both = real[:, 1:] & real[:, :-1]
    true_steps = np.array([[np.sum((labels[:, :-1] == a) & (labels[:, 1:] == b) & both) for b in (0, 1)]
                           for a in (0, 1)], float)
    lines = max(1, real.sum())
    for _ in range(FIT_STEPS):
        emit = np.stack([np.zeros((sequences, length)), features @ weights], axis=2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, length):
            forward[:, t] = emit[:, t] + np.logaddexp(forward[:, t - 1, :1] + steps[0], forward[:, t - 1, 1:] + steps[1])
        for t in range(length - 2, -1, -1):
            ahead = np.where(both[:, t, None], emit[:, t + 1] + backward[:, t + 1], 0)
            after = np.logaddexp(ahead[:, :1] + steps[:, 0], ahead[:, 1:] + steps[:, 1])
            backward[:, t] = np.where(both[:, t, None], after, 0)
        joint = forward + backward
        chance = np.exp(joint[..., 1] - np.logaddexp(joint[..., 0], joint[..., 1]))
        pull = np.einsum("sl,slf->f", (labels - chance) * real, features)
        slopes = [pull / lines - SHRINKAGE * weights, np.zeros((2, 2))]
        if chained:
            pair = forward[:, :-1, :, None] + steps + (emit + backward)[:, 1:, None, :]
            pair = np.exp(pair - pair.max(axis=(2, 3), keepdims=True))
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            slopes[1] = (true_steps - np.einsum("slab,sl->ab", pair, both)) / lines - SHRINKAGE * steps
        speed = [0.9 * v + s for v, s in zip(speed, slopes)]
        weights, steps = weights + STEP_SIZE * speed[0], steps + STEP_SIZE * speed[1]
    return LineModel(weights, steps)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        quality_col: str = "quality") -> LineModel:
    """Fit the line model on documents labelled good (1) or bad (0).

    Only documents have labels, so the lines get theirs in two steps: a model without label
    changes, fitted as if all lines of a bad document were boilerplate, says which of them look
    like those of good documents; then the whole chain is fitted. At most ``MAX_LABELLED``
    documents and ``MAX_SEQUENCES`` of their sequences of ``FITTED_LINES`` lines are used. Without
    documents of both kinds every line counts as content.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("array<array<array<double>>>")
    def sequences(texts: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(texts):
            for text in part:
                rows = line_features(split_lines(text or "")).tolist()
                found.append([rows[i:i + FITTED_LINES] for i in range(0, len(rows), FITTED_LINES)])
        return pa.array(found, pa.list_(pa.list_(pa.list_(pa.float64()))))

    chosen = (labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("good")).where("id IS NOT NULL")
              .where(F.col("good").isin(0, 1)).orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(F.broadcast(chosen), "id")
            .select("id", "good", F.posexplode(sequences("body")).alias("place", "lines"))
            .orderBy(F.xxhash64("id", "place"), "id", "place").limit(MAX_SEQUENCES).collect())
    parts = [(np.array(r.lines), 1 - r.good) for r in rows]
    if len({bad for _, bad in parts}) < 2:
        return LineModel(np.r_[-1.0, np.zeros(len(FEATURES) - 1)], np.zeros((2, 2)))
    table = np.zeros((len(parts), max(len(x) for x, _ in parts), len(FEATURES)))
    for i, (x, _) in enumerate(parts):
        table[i, :len(x)] = x
    real, bad = table[..., 0] > 0, np.array([b for _, b in parts])[:, None]
    first = _fit(table, bad * real, real, chained=False)
    return _fit(table, bad * real * (table @ first.weights > 0), real, chained=True)


def judge(text: Optional[str], model: LineModel) -> dict:
    """The counts behind the rules, the content share, and whether the text stays."""
    text = text or ""
    words = text.encode().split()
    lines = split_lines(text)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    sizes = np.array([len(line) for line in lines], float)
    content = np.array(model.labels(line_features(lines)), int) == CONTENT if lines else np.empty(0, bool)
    share = float(sizes[content].sum() / sizes.sum()) if lines else 0.0
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, WHITE)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeats, "base_failed": failed, "content_share": share,
            "kept": not failed and share >= MIN_CONTENT}


def with_quality(docs: DataFrame, model: LineModel, text_col: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct of counts, ``base_failed``, ``content_share`` and ``kept``.

    Words are runs of characters other than ASCII white space. A text fails the base rules with
    fewer than ten words or with over a fifth of its words in repeated five-word windows; otherwise
    it stays if at least half of its characters are in lines labelled content. Null and empty texts
    have no words and go. Each row is judged by its own text alone.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(REPORT)
    def report(texts: pa.Array) -> pa.Array:
        kinds = {int: pa.int64(), bool: pa.bool_(), float: pa.float64()}
        rows = [judge(t, model) for part in text_slices(texts) for t in part]
        sample = judge("", model)
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kinds[type(v)]) for k, v in sample.items()],
                                          list(sample))

    return docs.withColumn(name, report(F.col(text_col)))
