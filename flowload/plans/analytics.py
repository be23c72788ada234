"""SQL-step analytics over the loaded tables: joins, rollups, top-k and anti-joins.

Aggregations are pushed below joins where the result allows it, so a heavy account or
campaign is combined map-side before any key is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowload.operators import load as ld
from flowload.session import read_table

REVENUE_BY_TIER_SQL = """
select a.tier, count(*) as orders, count(distinct a.account_id) as accounts,
       cast(sum(o.amount) as decimal(22,2)) as revenue
from shop_orders o left join accounts a on a.account_id = o.account_id group by a.tier
"""


def account_revenue_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per account tier: orders pre-aggregated per account, then joined to accounts."""
    per_account = (read_table(spark, source_dir, "shop_orders").groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("rev")))
    accounts = read_table(spark, source_dir, "accounts").select(F.col("account_id").alias("acc"), "tier")
    joined = per_account.join(accounts, per_account["account_id"] == accounts["acc"], "left")
    return joined.groupBy("tier").agg(F.sum("n").cast("bigint").alias("orders"),
                                      F.count("acc").alias("accounts"),
                                      F.sum("rev").cast("decimal(22,2)").alias("revenue"))


AD_KEYS = ["report_date", "campaign_id", "ad_id"]

SPEND_ROLLUP_SQL = """
with latest as (
  select * from (
    select *, row_number() over (partition by report_date, campaign_id, ad_id
                                 order by pulled_at desc, impressions desc, link_clicks desc, spend desc,
                                          conversions desc nulls last, currency desc) as rn
    from ad_stats) where rn = 1)
select cast(date_trunc('month', report_date) as date) as month, campaign_id,
       cast(grouping(cast(date_trunc('month', report_date) as date)) + grouping(campaign_id) as integer) as level,
       sum(impressions) as impressions, sum(spend) as spend, sum(conversions) as conversions
from latest group by rollup (cast(date_trunc('month', report_date) as date), campaign_id)
"""


def campaign_spend_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest ad figures rolled up by month and campaign with subtotals and a grand total."""
    latest = ld.dedupe_latest(read_table(spark, source_dir, "ad_stats"), AD_KEYS, [F.col("pulled_at")])
    monthly = latest.withColumn("month", F.trunc("report_date", "month"))
    return (monthly.rollup("month", "campaign_id")
            .agg((F.grouping("month") + F.grouping("campaign_id")).cast("int").alias("level"),
                 F.sum("impressions").alias("impressions"), F.sum("spend").alias("spend"),
                 F.sum("conversions").alias("conversions"))
            .select("month", "campaign_id", "level", "impressions", "spend", "conversions"))


TOP_ACCOUNTS_SQL = """
select cast(row_number() over (order by total desc nulls last, account_id) as integer) as rank, account_id, total from (
  select account_id, cast(sum(amount) as decimal(22,2)) as total from shop_orders
  where account_id is not null group by account_id)
order by total desc nulls last, account_id limit 20
"""

TOP_K = 20


def top_accounts_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 accounts with the largest order total; a distributed top-k, then ranks on 20 rows."""
    totals = (read_table(spark, source_dir, "shop_orders").where(F.col("account_id").isNotNull())
              .groupBy("account_id").agg(F.sum("amount").cast("decimal(22,2)").alias("total")))
    top = totals.orderBy(F.col("total").desc_nulls_last(), F.col("account_id")).limit(TOP_K)
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("account_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "total")


ORPHAN_ORDERS_SQL = """
select order_id, account_id from shop_orders o
where not exists (select 1 from accounts a where a.account_id = o.account_id)
"""


def orders_without_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose account is missing at the source (null accounts count as missing)."""
    accounts = read_table(spark, source_dir, "accounts").select("account_id")
    return read_table(spark, source_dir, "shop_orders").join(accounts, "account_id", "left_anti") \
        .select("order_id", "account_id")
