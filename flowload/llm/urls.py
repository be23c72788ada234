"""Web addresses allowed or blocked: by rules, and elsewhere by the words in host and path."""

from __future__ import annotations

import math
from typing import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowload.llm.tables import prepare_workers, stored

# Longer words are not looked for in host names.
MAX_WORD = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case, and the path without query and fragment.

    Both are empty for null and for text without ``://``.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` whose host is the given one or a parent of it and whose path begins the given one."""
    found = F
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(f"/{start}"))
        found = found.when(fits, F.lit(rule))
    return found if rules else F.lit(None).cast("string")


def word_counts(texts: DataFrame, html_col: str) -> DataFrame:
    """``(word, n)``: how often each word of letters stands in the text of web pages, in lower case."""
    text = F.regexp_replace(html_col, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
    return texts.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, costs: dict[tuple[int, int], float], total: float) -> list[str]:
    """The most probable words that make up ``name`` (Viterbi).

    ``costs`` has the negative log probability of known words by their start and end. An unknown
    one is less probable than any known word, ten times less for each further letter.
    """
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        cost, start = min((best[start] + costs.get((start, end), total + (end - start) * math.log(10)), start)
                          for start in range(max(0, end - MAX_WORD), end))
        best.append(cost)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``(host, tokens)``: the words of every distinct host, in order. ``words`` has ``(word, n)``.

    Dots, hyphens and the like separate; what stands between is split into the words that make it
    most probable. Every part of a name that can be a word is looked up by a join, so neither the
    hosts nor the words need fit into one place.
    """
    prepare_workers(hosts.sparkSession)
    named = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit(r"[\p{L}\p{N}]+"), 0)).alias("place", "name"))
    names = named.select("name").distinct()
    spans = (names.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
             .select("name", "start", F.explode(F.expr(f"sequence(start + 1, least(start + {MAX_WORD}, length(name)))")).alias("end"))
             .withColumn("word", F.expr("substr(name, start + 1, end - start)")))
    total = float(words.agg(F.sum("n")).first()[0] or 1)
    known = (spans.join(words, "word")
             .groupBy("name").agg(F.collect_list(F.struct("start", "end", (F.lit(math.log(total)) - F.log("n")).alias("cost"))).alias("known")))

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([best_split(name, {(k["start"], k["end"]): k["cost"] for k in spans or []}, math.log(total))
                         for name, spans in zip(texts.to_pylist(), found.to_pylist())], pa.list_(pa.string()))

    parts = names.join(known, "name", "left").select("name", split("name", "known").alias("words"))
    return (named.join(parts, "name").groupBy("host")
            .agg(F.flatten(F.expr("transform(sort_array(collect_list(struct(place, words))), p -> p.words)")).alias("tokens")))


def judge_urls(pages: DataFrame, words: DataFrame, allow: Sequence[str], block: Sequence[str],
               url_col: str = "url", name: str = "judged") -> DataFrame:
    """``pages`` with a struct ``name``: host, path, rule, verdict, host_words and log_odds of every address.

    Where rules fit, the longest one decides. The addresses they decide are the examples from which
    a multinomial naive Bayes model learns how much each word of a host and of a path speaks for
    blocking; it decides the others (``log_odds`` above 0: block). Numbers in paths count as one
    word, and words without examples say nothing. Without any example everything else is allowed.

    All rows stay, repeated ones too. A null address, or one without ``://``, has an empty host and
    path and is judged by the model's prior alone. A column of ``pages`` called like ``name`` is
    replaced. Rules are compared one by one with each address, so they should be hundreds, not
    millions. ``words`` has ``(word, n)``, see ``word_counts``.

    Each distinct host and form of path is scored once, so an address that fills a third of the
    table costs no more than any other.
    """
    if set(allow) & set(block):
        raise ValueError(f"rules both allowed and blocked: {sorted(set(allow) & set(block))}")
    others = [c for c in pages.columns if c != name]
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.struct(*others).alias("row"), host.alias("host"), path.alias("path"))
    rows = (rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
            .withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block))))
            .withColumn("form", F.regexp_replace(F.translate("path", UPPER, LOWER), r"\p{N}+", "0")))
    counts = [F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")]
    hosts = stored(rows.groupBy("host").agg(*counts), "url-hosts")
    forms = stored(rows.groupBy("form").agg(*counts), "url-forms")
    hosts = stored(hosts.join(host_words(hosts, words), "host", "left"), "url-host-words")
    # A slash marks words of a path: "en" in a host is another word than "/en".
    forms = forms.withColumn("tokens", F.expr(r"transform(regexp_extract_all(form, r'[\p{L}\p{N}]+', 0), t -> '/' || t)"))
    keyed = (hosts.select(F.lit(True).alias("is_host"), F.col("host").alias("key"), "bad", "good", "tokens")
             .unionByName(forms.select(F.lit(False).alias("is_host"), F.col("form").alias("key"), "bad", "good", "tokens")))
    tokens = keyed.select("is_host", "key", "bad", "good", F.explode("tokens").alias("token"))
    seen = stored(tokens.groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                  .where("bad + good > 0"), "url-tokens")
    sums = seen.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    of_bad, of_good = ((n or 0) + sums[0] for n in sums[1:])
    bad, good = (n or 0 for n in hosts.agg(F.sum("bad"), F.sum("good")).first())
    prior = math.log((bad + 1) / (good + 1)) if bad + good else 0.0
    weights = seen.select("token", (F.log((F.col("bad") + 1) / F.lit(of_bad)) - F.log((F.col("good") + 1) / F.lit(of_good))).alias("weight"))
    scores = stored(tokens.join(weights, "token").groupBy("is_host", "key").agg(F.sum("weight").alias("score")), "url-scores")
    of_host = (hosts.select("host", "tokens").join(scores.where("is_host").select(F.col("key").alias("host"), F.col("score").alias("host_score")), "host", "left"))
    of_form = scores.where("NOT is_host").select(F.col("key").alias("form"), F.col("score").alias("form_score"))
    odds = F.round(F.lit(prior) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("form_score", F.lit(0.0)), 9)
    verdict = F.when(F.coalesce("blocked", odds > 0), "block").otherwise("allow")
    judged = rows.join(of_host, "host", "left").join(of_form, "form", "left")
    return judged.select(*[F.col("row")[c].alias(c) for c in others],
                         F.struct("host", "path", "rule", verdict.alias("verdict"),
                                  F.coalesce("tokens", F.array().cast("array<string>")).alias("host_words"),
                                  odds.alias("log_odds")).alias(name))
