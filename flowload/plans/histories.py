"""Jobs on the past of a table: order histories, account versions as of an order, replicas and late figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.operators.extract import ts_lit
from flowload.functions.offsets import binlog_offset, file_number
from flowload.operators import cdc, history
from flowload.operators import load as ld
from flowload.session import join_path, new_run_dir, read_table

ORDER_HISTORY_SQL = """
with ranked as (select distinct order_id, op, account_id, status, amount, modified_on,
                       cast(regexp_extract(log_file, '[^.]*$') as integer) as file_no, log_pos from order_changes),
seen as (select *, lag(op) over w as old_op, lag(account_id) over w as old_account, lag(status) over w as old_status,
                lag(amount) over w as old_amount from ranked window w as (partition by order_id order by file_no, log_pos)),
edges as (select *, lead(modified_on) over (partition by order_id order by file_no, log_pos) as valid_to from seen
          where if(op = 'd', old_op <> 'd', old_op is null or old_op = 'd' or account_id is distinct from old_account
                   or status is distinct from old_status or amount is distinct from old_amount))
select order_id, cast(row_number() over (partition by order_id order by file_no, log_pos) as integer) as version_no,
       account_id, status, amount, modified_on as valid_from, valid_to from edges where op <> 'd'
"""


def order_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state that an order ever had, with the time it held, from the change log."""
    return history.version_history(read_table(spark, source_dir, "order_changes"), ["order_id"], binlog_offset(),
                                   file_number("log_file"), ["account_id", "status", "amount"], "modified_on")


ORDERS_AS_OF_SQL = """
select o.order_id, o.account_id, o.amount, o.created_on, v.tier, v.seats, v.country_code, v.valid_from
from shop_orders o left join lateral (
  select * from account_versions a where a.account_id = o.account_id and a.valid_from <= o.created_on
    and (a.valid_to is null or o.created_on < a.valid_to) order by a.valid_from desc limit 1) v on true
"""


def orders_with_account_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with tier, seats and country as its account had them when it was created."""
    orders = read_table(spark, source_dir, "shop_orders").select("order_id", "account_id", "amount", "created_on")
    return history.with_version_as_of(orders, read_table(spark, source_dir, "account_versions"), ["account_id"], "created_on",
                                      ["tier", "seats", "country_code"])


CURRENT_PROFILES_SQL = """
with first as (select * from (select *, row_number() over (partition by source_name, offset_token, event_no order by arrival_seq) as rn
                              from token_changes) where rn = 1),
latest as (select * from (select *, row_number() over (partition by source_name, profile_id order by arrival_seq desc) as last
                          from first) where last = 1)
select source_name, profile_id, display_name, plan, credit, offset_token, event_no, arrival_seq from latest where op <> 'd'
"""


def change_log_gtid_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profiles from logs whose offsets say nothing about order, applied by first delivery.

    The target records each source's last applied offset, where a next run asks the source to go on.
    """
    keys = ["source_name", "profile_id"]
    payload = ["display_name", "plan", "credit", "offset_token", "event_no", "arrival_seq"]
    changes = read_table(spark, source_dir, "token_changes")
    once = history.first_deliveries(changes, ["source_name", "offset_token", "event_no"], "arrival_seq")
    root = new_run_dir(spark, "profiles")
    once = ld.stage(once, join_path(root, "changes"))
    last = once.groupBy("source_name").agg(F.max_by("offset_token", "arrival_seq").alias("token")).collect()
    target = ld.Target(spark, join_path(root, "target"), "profiles")
    ld.load_overwrite(target, cdc.latest_per_key(once, keys, F.col("arrival_seq"), payload),
                      info={"offsets": {row.source_name: row.token for row in last}})
    return cdc.live_rows(target.read()).select(*keys, *payload)


REPLICA_DIFFERENCES_SQL = """
with replica as (select * from (
  select *, row_number() over (partition by order_id
            order by cast(regexp_extract(log_file, '[^.]*$') as integer) desc, log_pos desc) as rn
  from (select distinct * from order_changes)) where rn = 1 and op <> 'd'),
joined as (select coalesce(s.order_id, r.order_id) as order_id, s.order_id is null as no_source, r.order_id is null as no_replica,
  list_filter([if(s.account_id is distinct from r.account_id, 'account_id', null), if(s.status is distinct from r.status, 'status', null),
               if(s.amount is distinct from r.amount, 'amount', null),
               if(s.modified_on is distinct from r.modified_on, 'modified_on', null)], lambda x: x is not null) as cols
  from shop_orders s full join replica r on s.order_id = r.order_id)
select order_id, case when no_replica then 'missing_in_replica' when no_source then 'missing_in_source' else 'different' end as difference,
       if(no_replica or no_source, [], cols) as differing_columns
from joined where no_replica or no_source or len(cols) > 0
"""


def stream_only_replica_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on which the source table and a replica built from its change log alone disagree."""
    columns = ["account_id", "status", "amount", "modified_on"]
    replica = cdc.apply_changes(read_table(spark, source_dir, "order_changes"), ["order_id"], binlog_offset(), columns)
    return history.table_differences(read_table(spark, source_dir, "shop_orders"), replica, ["order_id"], columns)


REVISION_LAG_SQL = """
with rows as (select distinct report_date, campaign_id, ad_id, conversions, pulled_at,
                     date_diff('day', report_date, cast(pulled_at as date)) as lag_days from ad_stats),
lags as (select lag_days, lag(lag_days) over (order by lag_days) as lower from (select distinct lag_days from rows)),
states as (select * from (select l.lag_days, l.lower, r.report_date, r.campaign_id, r.ad_id, r.conversions,
                    row_number() over (partition by l.lag_days, report_date, campaign_id, ad_id
                                       order by pulled_at desc, conversions desc nulls last) as rn
             from lags l join rows r on r.lag_days <= l.lag_days) where rn = 1),
sums as (select s.lag_days, count(*) as figures, count(*) filter (o.ad_id is not null and o.conversions is distinct from s.conversions) as revised,
                coalesce(sum(s.conversions), 0) as conversions
         from states s left join states o on o.lag_days = s.lower and o.report_date = s.report_date
                                          and o.campaign_id = s.campaign_id and o.ad_id = s.ad_id group by s.lag_days)
select cast(lag_days as integer) as lag_days, figures, revised, conversions,
       conversions / nullif(last_value(conversions) over (order by lag_days rows between unbounded preceding and unbounded following), 0) as share
from sums
"""


def ads_revision_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the final ad conversions is known so many days after the report day."""
    return history.revision_lag(read_table(spark, source_dir, "ad_stats"), ["report_date", "campaign_id", "ad_id"],
                                "report_date", "pulled_at", "conversions")


SEAT_USAGE_SQL = """
with held as (select distinct account_id, tier, seats, valid_from, coalesce(valid_to, timestamp '2025-07-01') as ends from account_versions
              where valid_from < coalesce(valid_to, timestamp '2025-07-01')),
edges as (select account_id, valid_from as moment from held union select account_id, ends from held
          union select account_id, m from held, unnest(generate_series(timestamp '2025-01-01', timestamp '2025-07-01', interval 1 month)) as t(m)),
spans as (select account_id, moment, lead(moment) over (partition by account_id order by moment) as until from edges),
counted as (select s.account_id, s.moment, s.until, h.tier, h.seats, row_number() over (partition by s.account_id, s.moment
                     order by h.valid_from desc, h.seats desc nulls last, h.tier desc) as rn
            from spans s join held h on h.account_id = s.account_id and h.valid_from <= s.moment and s.moment < h.ends
            where s.moment >= timestamp '2025-01-01' and s.moment < timestamp '2025-07-01')
select cast(date_trunc('month', moment) as date) as month, tier, count(distinct account_id) as accounts,
       sum(coalesce(seats, 0) * date_diff('microsecond', moment, until)) / 86400000000.0 as seat_days
from counted where rn = 1 group by 1, 2
"""


def monthly_seat_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence use from January to June 2025: accounts and seat days per tier and month.

    Each moment counts once for an account, also where its versions overlap.
    """
    first, last = ts_lit("2025-01-01"), ts_lit("2025-07-01")
    spans = (history.spans_that_count(read_table(spark, source_dir, "account_versions"), ["account_id"], ["seats", "tier"], last)
             .where((F.col("span_start") < last) & (F.col("span_end") > first))
             .withColumns({"span_start": F.greatest("span_start", first), "span_end": F.least("span_end", last)}))
    months = spans.select("*", F.explode(history.months_of(F.col("span_start"), F.col("span_end"))).alias("month"))
    start = F.greatest("span_start", F.col("month").cast("timestamp_ntz"))
    end = F.least("span_end", F.add_months("month", 1).cast("timestamp_ntz"))
    used = (months.where(start < end).groupBy("month", "tier", "account_id")
            .agg(F.sum(F.coalesce("seats", F.lit(0)).cast("decimal(20,0)") * F.timestamp_diff("MICROSECOND", start, end)).alias("_used")))
    return used.groupBy("month", "tier").agg(F.count(F.lit(1)).alias("accounts"),
                                             (F.sum("_used").cast("double") / F.lit(86_400_000_000.0)).alias("seat_days"))


PULL_GAPS_SQL = """
with pulls as (select json_extract_string(request_params, '$.project') as project, fetched_at,
                      try_strptime(json_extract_string(request_params, '$.updated_after'), '%Y-%m-%dT%H:%M:%S.000+0000') as since,
                      http_status = 200 and coalesce(json_valid(body), false) as good
               from api_responses where endpoint = '/v1/tickets' and json_valid(request_params)),
spans as (select * from pulls where project is not null and since < fetched_at),
ordered as (select project, since, max(fetched_at) over (partition by project order by since, fetched_at
                                                         rows between unbounded preceding and 1 preceding) as covered from spans where good)
select o.project, o.covered as gap_start, o.since as gap_end,
       (select count(*) from spans f where not f.good and f.project = o.project and f.since < o.since and f.fetched_at > o.covered) as failed_pulls
from ordered o where o.covered < o.since
"""


def ticket_pull_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of time per project that no successful ticket pull has covered, with the failed pulls in them.

    A pull covers the time from its ``updated_after`` to when it was fetched.
    """
    asked = F.from_json("request_params", "project string, updated_after string")
    since = F.when(F.col("asked.updated_after").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.000\+0000$"),
                   F.substring("asked.updated_after", 1, 19).try_cast("timestamp_ntz"))
    good = (F.col("http_status") == 200) & F.try_parse_json("body").isNotNull()
    pulls = (read_table(spark, source_dir, "api_responses").where(F.col("endpoint") == "/v1/tickets")
             .select(asked.alias("asked"), "fetched_at", F.coalesce(good, F.lit(False)).alias("good"))
             .select("asked.project", since.alias("since"), "fetched_at", "good").where("project IS NOT NULL AND since IS NOT NULL"))
    gaps = history.uncovered_spans(pulls.where("good"), ["project"], "since", "fetched_at")
    return history.with_overlaps(gaps, pulls.where("NOT good"), ["project"], "since", "fetched_at", "failed_pulls")
