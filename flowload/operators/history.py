"""What a change log and a versioned table say about the past: intervals, states as of an event, and differences."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def version_history(changes: DataFrame, keys: Sequence[str], seq: Column, bucket: Column, payload: Sequence[str],
                    ts: str, op: str = "op") -> DataFrame:
    """Every state of each key with the time it held: ``keys``, ``version_no``, payload, ``valid_from``, ``valid_to``.

    A change that alters nothing starts no version, and a delete only ends the open one. Exact
    repeats count once; ``valid_to`` is null for a version still open.

    Events are split per key into ``bucket``s, which must follow the order of ``seq`` (the log
    file of a log position). Only one row per key and bucket carries state over the edges, so a
    key with very many changes is spread over as many tasks as it has buckets.
    """
    keys = list(keys)
    rows = changes.select(*keys, seq.alias("_seq"), bucket.alias("_b"), F.col(ts).alias("_ts"),
                          (F.col(op) == "d").alias("_gone"), F.struct(*payload).alias("_state")).distinct()
    inside, across = Window.partitionBy(*keys, "_b").orderBy("_seq"), Window.partitionBy(*keys).orderBy("_b")
    state = F.struct("_gone", "_state")
    last = (rows.groupBy(*keys, "_b").agg(F.max_by(state, "_seq").alias("_last"))
            .select(*keys, "_b", F.lag("_last").over(across).alias("_carried")))
    before = F.coalesce(F.lag(state).over(inside), F.col("_carried"))
    known = rows.join(last, [*keys, "_b"]).withColumn("_before", before)
    was_open = F.coalesce(~F.col("_before._gone"), F.lit(False))
    same = was_open & F.col("_before._state").eqNullSafe(F.col("_state"))
    # What starts or ends a version; between two of these nothing changes.
    edges = known.where(F.when(F.col("_gone"), was_open).otherwise(~same)).select(*keys, "_b", "_seq", "_ts", "_gone", "_state")
    per_bucket = (edges.groupBy(*keys, "_b").agg(F.count_if(~F.col("_gone")).alias("_n"), F.min_by("_ts", "_seq").alias("_first"))
                  .select(*keys, "_b", (F.sum("_n").over(across) - F.col("_n")).alias("_earlier"), F.lead("_first").over(across).alias("_next")))
    numbered = (edges.join(per_bucket, [*keys, "_b"])
                .withColumn("version_no", (F.col("_earlier") + F.count_if(~F.col("_gone")).over(inside)).cast("int"))
                .withColumn("valid_to", F.coalesce(F.lead("_ts").over(inside), F.col("_next"))))
    return numbered.where(~F.col("_gone")).select(*keys, "version_no", *[F.col(f"_state.{c}").alias(c) for c in payload],
                                                  F.col("_ts").alias("valid_from"), "valid_to")


def with_version_as_of(rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str],
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """``rows`` with ``columns`` and ``valid_from`` of the version of the same key that was valid at ``at``.

    Of several valid ones the one that started last counts; without any the columns are null. The
    versions of a key travel as one sorted array, so every row is joined once, whatever the number of
    versions. They should fit into a row, as those of an account or a product do.
    """
    history = (versions.where(F.col(valid_from).isNotNull()).groupBy(*keys)
               .agg(F.reverse(F.sort_array(F.collect_list(F.struct(valid_from, valid_to, *columns)))).alias("_versions")))
    valid = F.filter("_versions", lambda v: (v[valid_from] <= F.col(at)) & (v[valid_to].isNull() | (F.col(at) < v[valid_to])))
    return (rows.join(history, list(keys), "left").withColumn("_version", F.try_element_at(valid, F.lit(1)))
            .select(*rows.columns, *[F.col(f"_version.{c}").alias(c) for c in [*columns, valid_from]]))


def first_deliveries(changes: DataFrame, event: Sequence[str], arrival: Optional[str]) -> DataFrame:
    """Each change once, as it was first delivered; ``event`` identifies a change.

    For sources whose offsets are opaque (transaction ids, resume tokens): their text gives no
    order, so the place of a change is the lowest number of the ``arrival`` sequence. A change
    delivered again later is thereby not newer. Without an arrival sequence this fails.
    """
    if not arrival or arrival not in changes.columns:
        raise ValueError(f"opaque offsets need an arrival sequence column to be ordered by, not {arrival!r}")
    rest = [c for c in changes.columns if c not in event]
    first = changes.groupBy(*event).agg(F.min(F.struct(arrival, *[c for c in rest if c != arrival])).alias("_first"))
    return first.select(*event, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*changes.columns)


def table_differences(source: DataFrame, replica: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key on which two tables disagree: ``difference`` and ``differing_columns``.

    Nulls equal nulls and text is compared exactly. One join on the key.
    """
    both = (source.select(*keys, F.struct(*columns).alias("_s"))
            .join(replica.select(*keys, F.struct(*columns).alias("_r")), list(keys), "full_outer"))
    found = F.array_compact(F.array(*[F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(f"_r.{c}")), F.lit(c)) for c in columns]))
    missing = F.col("_s").isNull() | F.col("_r").isNull()
    return (both.select(*keys, F.when(F.col("_r").isNull(), "missing_in_replica").when(F.col("_s").isNull(), "missing_in_source")
                        .otherwise("different").alias("difference"),
                        F.when(missing, F.array().cast("array<string>")).otherwise(found).alias("differing_columns"), missing.alias("_m"))
            .where(F.col("_m") | (F.size("differing_columns") > 0)).drop("_m"))


def revision_lag(rows: DataFrame, keys: Sequence[str], day: str, pulled: str, figure: str) -> DataFrame:
    """How complete a reported ``figure`` is so many days after its ``day``.

    Per lag that occurs: ``figures`` known by then, those ``revised`` since the next lower lag, the
    sum of their values and its ``share`` of the final sum. A figure counts with its latest pull so far.

    Each figure adds only what it changes at a lag, and the sums over lags are formed from those
    few rows. So figures are never joined to all lags, and they are shuffled once.
    """
    keys = list(keys)
    lag = F.date_diff(F.to_date(pulled), F.col(day))
    states = (rows.select(*keys, lag.alias("lag_days"), pulled, figure).repartition(*keys)
              .groupBy(*keys, "lag_days").agg(F.max(F.struct(pulled, figure))[figure].alias("_now")))
    order = Window.partitionBy(*keys).orderBy("lag_days")
    steps = states.select("lag_days", "_now", F.lag("_now").over(order).alias("_old"), (F.row_number().over(order) == 1).alias("_new"))
    changed = steps.groupBy("lag_days").agg(
        F.count_if("_new").alias("_figures"), F.count_if(~F.col("_new") & ~F.col("_old").eqNullSafe(F.col("_now"))).alias("revised"),
        F.sum(F.coalesce("_now", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0))).alias("_sum"))
    # One row per lag from here on.
    so_far = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.nullif(F.sum("_sum").over(whole), F.lit(0.0))
    value = F.sum("_sum").over(so_far)
    return changed.select("lag_days", F.sum("_figures").over(so_far).alias("figures"), "revised", value.alias(figure),
                          F.try_divide(value, total).alias("share"))


def spans_that_count(versions: DataFrame, keys: Sequence[str], rank: Sequence[str], until: Column,
                     valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Which version of each key counts when: ``keys``, ``rank`` columns, ``span_start``, ``span_end``.

    Of overlapping versions the one that started last counts, then the one with the greatest ``rank``
    columns (null is least); an earlier one counts again after a later one has ended. Open versions
    end at ``until``; versions that end before they start never count, and repeated ones count once.
    The versions of a key travel as one array, which should fit into a row.
    """
    end = F.coalesce(valid_to, until)
    known = (versions.where(F.col(valid_from) < end).groupBy(*keys)
             .agg(F.collect_set(F.struct(F.struct(valid_from, *rank).alias("own"), end.alias("end"))).alias("_versions")))
    edges = F.array_sort(F.array_distinct(F.concat(F.transform("_versions", lambda v: v["own"][valid_from]),
                                                   F.transform("_versions", lambda v: v["end"]))))
    pairs = F.arrays_zip(F.slice("_edges", 1, F.size("_edges") - 1).alias("start"), F.slice("_edges", 2, F.size("_edges") - 1).alias("end"))
    spans = (known.withColumn("_edges", edges).select(*keys, "_versions", F.explode(pairs).alias("_span"))
             .select(*keys, "_versions", F.col("_span.start").alias("span_start"), F.col("_span.end").alias("span_end")))
    holding = F.filter("_versions", lambda v: (v["own"][valid_from] <= F.col("span_start")) & (F.col("span_start") < v["end"]))
    best = F.array_max(F.transform(holding, lambda v: v["own"]))
    return (spans.withColumn("_best", best).where("_best IS NOT NULL")
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rank], "span_start", "span_end"))


def months_of(start: Column, end: Column) -> Column:
    """First days of the months that a span touches, as an array."""
    return F.sequence(F.trunc(start, "month"), F.to_date(end), F.expr("interval 1 month"))


def uncovered_spans(spans: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The gaps between the spans of each key: ``keys``, ``gap_start``, ``gap_end``.

    Spans may overlap, touch and repeat; empty ones count for nothing. They are compared within the
    month they start in, and only the latest end of each month is carried over to the next ones, so
    a key with very many spans is spread over as many tasks as it has months.
    """
    keys = list(keys)
    rows = spans.where(F.col(start) < F.col(end)).select(*keys, F.trunc(start, "month").alias("_m"), F.col(start).alias("_s"), F.col(end).alias("_e"))
    earlier = Window.partitionBy(*keys).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "_m").agg(F.max("_e").alias("_last")).select(*keys, "_m", F.max("_last").over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_m").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.max("_e").over(inside), F.col("_carried"))
    return (rows.join(carried, [*keys, "_m"]).withColumn("_covered", covered).where(F.col("_covered") < F.col("_s"))
            .select(*keys, F.col("_covered").alias("gap_start"), F.col("_s").alias("gap_end")))


def with_overlaps(gaps: DataFrame, spans: DataFrame, keys: Sequence[str], start: str, end: str, name: str) -> DataFrame:
    """``gaps`` with the number of ``spans`` of the same key that share more than a boundary with each.

    Both sides meet by the months they touch, and a pair counts only in the first month of both.
    """
    keys, edges = list(keys), ["gap_start", "gap_end"]
    left = gaps.select(*keys, *edges, F.explode(months_of(F.col("gap_start"), F.col("gap_end"))).alias("_m"))
    right = (spans.where(F.col(start) < F.col(end))
             .select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e"), F.explode(months_of(F.col(start), F.col(end))).alias("_m")))
    met = (left.join(right, [*keys, "_m"])
           .where((F.col("_s") < F.col("gap_end")) & (F.col("gap_start") < F.col("_e"))
                  & (F.col("_m") == F.greatest(F.trunc("_s", "month"), F.trunc("gap_start", "month"))))
           .groupBy(*keys, *edges).agg(F.count(F.lit(1)).alias(name)))
    return gaps.join(met, [*keys, *edges], "left").select(*keys, *edges, F.coalesce(name, F.lit(0)).cast("long").alias(name))
