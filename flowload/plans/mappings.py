"""Column-mapping jobs: deltas applied to the accounts and orders tables, and an explicit nested
mapping of landed ticket items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.operators import load as ld
from flowload.operators.mapping import (ColumnDelta, MappingError, apply_mapping, enforce_required, map_columns,
                                        mapping_read_schema, required_report)
from flowload.session import join_path, new_run_dir, read_table
from flowload.sources.responses import explode_response


def _accounts(spark, source_dir):
    return read_table(spark, source_dir, "accounts")


ACCOUNTS_WITHOUT_NOTES_SQL = """
select account_id, email_address, full_name, country_code, tier, created_at, updated_at, is_deleted from accounts
"""


def column_deselect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts without the unselected ``internal_notes`` column."""
    return map_columns(_accounts(spark, source_dir), [ColumnDelta("internal_notes", is_selected=False)])


RENAMED_ACCOUNTS_SQL = """
select account_id, email_address as "EMAIL", full_name as display_name, country_code, tier, internal_notes,
       created_at, updated_at, is_deleted from accounts
"""


def column_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with ``email_address`` and ``full_name`` renamed in place."""
    return map_columns(_accounts(spark, source_dir),
                       [ColumnDelta("email_address", alias="EMAIL"), ColumnDelta("full_name", alias="display_name")])


RETYPED_ORDERS_SQL = """
select order_id, account_id, status, cast(amount as double) as amount, currency, cast(created_on as date) as created_on,
       modified_on, cast(modified_epoch as varchar) as modified_epoch from shop_orders
"""


def column_retype(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with amount as double, created_on as its date and modified_epoch as text."""
    deltas = [ColumnDelta("amount", type="double"), ColumnDelta("modified_epoch", type="string"),
              ColumnDelta("created_on", type="date")]
    return map_columns(read_table(spark, source_dir, "shop_orders"), deltas, on_error="null")


EMAIL_NORM_SQL = """
select account_id, email_address as "EMAIL", lower(trim(email_address, ' ')) as email_norm from accounts
"""


def calc_column_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """A calculated column on source names, next to the renamed source column."""
    deltas = [ColumnDelta("email_address", alias="EMAIL"),
              ColumnDelta("email_norm", expression="lower(trim(email_address))", expression_mode="source")]
    mapped = map_columns(_accounts(spark, source_dir), deltas)
    return mapped.select("account_id", "EMAIL", "email_norm")


AMOUNT_CENTS_SQL = """
select order_id, cast(amount as double) as amount_usd, cast(round(cast(amount as double) * 100) as bigint) as amount_cents
from shop_orders
"""


def calc_column_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """A calculated column on destination names after rename and cast."""
    deltas = [ColumnDelta("amount", alias="amount_usd", type="double"),
              ColumnDelta("amount_cents", expression="cast(round(amount_usd * 100) as bigint)",
                          expression_mode="target")]
    mapped = map_columns(read_table(spark, source_dir, "shop_orders"), deltas)
    return mapped.select("order_id", "amount_usd", "amount_cents")


ORDERED_ACCOUNTS_SQL = """
select updated_at, account_id, tier, email_address, full_name, country_code, internal_notes, created_at, is_deleted
from accounts
"""


def column_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destination columns ordered by the mapping's order field, the rest in source order."""
    deltas = [ColumnDelta("updated_at", order=1), ColumnDelta("account_id", order=2), ColumnDelta("tier", order=3)]
    return map_columns(_accounts(spark, source_dir), deltas)


REQUIRED_COLUMNS = ["account_id", "created_at", "email_address"]

REQUIRED_NULLS_SQL = """
select 'account_id' as column_name, count(*) filter (where account_id is null) as null_rows,
       count(*) filter (where account_id is null) = 0 as passed from accounts
union all select 'created_at', count(*) filter (where created_at is null), count(*) filter (where created_at is null) = 0 from accounts
union all select 'email_address', count(*) filter (where email_address is null), count(*) filter (where email_address is null) = 0 from accounts
"""


def required_mode_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the REQUIRED columns, checked before the accounts are loaded.

    The report is computed in one scan and staged; when a column fails, the load is refused with
    an error naming the columns and the target stays empty. The output is the report.
    """
    accounts = _accounts(spark, source_dir)
    root = new_run_dir(spark, "required_mode_check")
    report = ld.stage(required_report(accounts, REQUIRED_COLUMNS), join_path(root, "report"))
    target = ld.Target(spark, join_path(root, "target"), "accounts")
    try:
        enforce_required(accounts, REQUIRED_COLUMNS, report)
        ld.load_append(target, map_columns(accounts, [ColumnDelta(c, mode="REQUIRED") for c in REQUIRED_COLUMNS]))
    except MappingError:
        if target.exists():
            raise
    return report


REPEATED_COUNTRY_SQL = """
select account_id, case when country_code is null then null else [country_code] end as country_code from accounts
"""


def repeated_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """``country_code`` with mode REPEATED: one-element arrays, null stays null."""
    mapped = map_columns(_accounts(spark, source_dir), [ColumnDelta("country_code", mode="REPEATED")])
    return mapped.select("account_id", "country_code")


# Mapping of a ticket item: source field -> destination name, type, date format, nested fields.
TICKET_MAPPING = [
    {"fieldName": "key", "name": "ticket_key", "type": "STRING"},
    {"fieldName": "fields", "name": "ticket", "type": "RECORD", "fields": [
        {"fieldName": "summary", "name": "summary", "type": "STRING"},
        {"fieldName": "status", "name": "status", "type": "RECORD", "fields": [
            {"fieldName": "name", "name": "name", "type": "STRING"}]},
        {"fieldName": "updated", "name": "updated", "type": "TIMESTAMP",
         "dateFormat": "%Y-%m-%dT%H:%M:%S.000+0000"},
        {"fieldName": "story_points", "name": "story_points", "type": "FLOAT"},
    ]},
]


def ticket_items(spark: SparkSession, source_dir: str, item_schema):
    responses = read_table(spark, source_dir, "api_responses")
    tickets = responses.where((F.col("endpoint") == "/v1/tickets") & (F.col("http_status") == 200))
    return explode_response(tickets, "body", "data.items", item_schema, keep=["response_id", "fetched_at"])


def explicit_nested_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed ticket items mapped field by field into a nested destination record."""
    schema = mapping_read_schema(TICKET_MAPPING)
    rows, _ = ticket_items(spark, source_dir, schema)
    packed = rows.select("response_id", F.col("item_pos").cast("int").alias("item_pos"),
                         F.struct(*[F.col(f.name) for f in schema.fields]).alias("_item"))
    return apply_mapping(packed, "_item", TICKET_MAPPING, keep=["response_id", "item_pos"])


TICKET_ITEMS_SQL = """
with parsed as (
  select response_id, fetched_at, try_cast(body as json) as j from api_responses
  where endpoint = '/v1/tickets' and http_status = 200 and json_valid(body)
    and json_type(try_cast(body as json), '$.data.items') = 'ARRAY'
), items as (
  select response_id, fetched_at, unnest(range(cast(json_array_length(j, '$.data.items') as bigint))) as pos, j
  from parsed
), item as (
  select response_id, fetched_at, pos, json_extract(j, '$.data.items[' || pos || ']') as it from items
)
select response_id, cast(pos as integer) as item_pos, json_extract_string(it, '$.key') as ticket_key,
       struct_pack(summary := json_extract_string(it, '$.fields.summary'),
                   status := case when json_extract(it, '$.fields.status') is null
                                    or json_type(it, '$.fields.status') = 'NULL' then null
                             else struct_pack(name := json_extract_string(it, '$.fields.status.name')) end,
                   updated := try_strptime(json_extract_string(it, '$.fields.updated'), '%Y-%m-%dT%H:%M:%S.000+0000'),
                   story_points := try_cast(json_extract_string(it, '$.fields.story_points') as double)) as ticket
from item
"""
