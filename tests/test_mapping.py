"""Column deltas, calculated columns, conversion error policy, time formats and explicit nested
mappings on small built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F, types as T

from flowload.functions.timefmt import parse_timestamp_ntz, strptime_to_spark
from flowload.operators.mapping import (ColumnDelta, MappingError, apply_mapping, map_columns,
                                        mapping_read_schema)


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(1, " Ann@X.io ", "12.5", "DE", "2025-01-02 03:04:05"),
                                  (2, None, "n/a", None, "2025-02-30 00:00:00")],
                                 "id bigint, email string, amount string, country string, seen string")


def test_deselect_rename_keep_order_of_the_rest(people):
    out = map_columns(people, [ColumnDelta("amount", is_selected=False), ColumnDelta("email", alias="EMAIL")])
    assert out.columns == ["id", "EMAIL", "country", "seen"]
    assert out.where("id = 1").first().EMAIL == " Ann@X.io "


def test_retype_error_policy(people):
    nulls = map_columns(people, [ColumnDelta("amount", type="double"), ColumnDelta("seen", type="timestamp")],
                        on_error="null")
    got = {r.id: (r.amount, r.seen) for r in nulls.collect()}
    assert got == {1: (12.5, dt.datetime(2025, 1, 2, 3, 4, 5)), 2: (None, None)}
    with pytest.raises(Exception):
        map_columns(people, [ColumnDelta("amount", type="double")], on_error="error").collect()
    with pytest.raises(MappingError):
        map_columns(people, [ColumnDelta("amount", type="double")], on_error="ignore")


def test_calculated_columns_source_and_target_mode(people):
    deltas = [ColumnDelta("email", alias="EMAIL"),
              ColumnDelta("email_norm", expression="lower(trim(email))", expression_mode="source"),
              ColumnDelta("amount", alias="amount_value", type="double"),
              ColumnDelta("cents", expression="cast(round(amount_value * 100) as bigint)", expression_mode="target",
                          type="bigint")]
    out = map_columns(people, deltas, on_error="null")
    row = out.where("id = 1").first()
    assert (row.EMAIL, row.email_norm, row.amount_value, row.cents) == (" Ann@X.io ", "ann@x.io", 12.5, 1250)
    assert out.where("id = 2").first().cents is None
    with pytest.raises(Exception):
        # a source-mode expression cannot see destination names
        map_columns(people, [ColumnDelta("email", alias="EMAIL"),
                             ColumnDelta("bad", expression="lower(EMAIL_X)")]).collect()


def test_order_repeated_and_key_marks(people):
    deltas = [ColumnDelta("seen", order=1), ColumnDelta("id", order=2, is_key=True),
              ColumnDelta("country", mode="REPEATED")]
    out = map_columns(people, deltas)
    assert out.columns == ["seen", "id", "email", "amount", "country"]
    assert {r.id: r.country for r in out.collect()} == {1: ["DE"], 2: None}
    assert out.schema["id"].metadata == {"is_key": True}
    with pytest.raises(MappingError):
        map_columns(people, [ColumnDelta("no_such_column", alias="x")])


def test_strptime_translation(spark):
    cases = [("%Y-%m-%dT%H:%M:%S.000+0000", "2025-03-04T05:06:07.000+0000"), ("%d/%m/%Y %% %H", "04/03/2025 % 05")]
    df = spark.createDataFrame([(text, strptime_to_spark(fmt)) for fmt, text in cases], "s string, p string")
    got = [r.t for r in df.select(F.to_timestamp_ntz("s", "p").alias("t")).collect()]
    assert got == [dt.datetime(2025, 3, 4, 5, 6, 7), dt.datetime(2025, 3, 4, 5)]
    with pytest.raises(ValueError):
        strptime_to_spark("%Q")


def test_time_format_parse_never_fails(spark):
    df = spark.createDataFrame([("2025-03-04T05:06:07.000+0000",), ("2025-02-30T00:00:00.000+0000",), ("junk",),
                                (None,)], "s string")
    got = [r.t for r in df.select(parse_timestamp_ntz(F.col("s"), "%Y-%m-%dT%H:%M:%S.000+0000").alias("t")).collect()]
    assert got == [dt.datetime(2025, 3, 4, 5, 6, 7), None, None, None]


def test_explicit_nested_mapping(spark):
    mapping = [
        {"fieldName": "key", "name": "ticket_key", "type": "STRING"},
        {"fieldName": "fields", "name": "ticket", "fields": [
            {"fieldName": "summary", "name": "summary"},
            {"fieldName": "status", "name": "status", "fields": [{"fieldName": "name", "name": "name"}]},
            {"fieldName": "updated", "name": "updated", "type": "TIMESTAMP", "dateFormat": "%Y-%m-%dT%H:%M:%S"},
            {"fieldName": "points", "name": "points", "type": "FLOAT"},
            {"fieldName": "labels", "name": "labels", "mode": "REPEATED"},
        ]},
    ]
    items = [{"key": "K-1", "extra": 1, "fields": {"summary": "s", "status": {"name": "Open"},
                                                    "updated": "2025-01-02T03:04:05", "points": "2.5",
                                                    "labels": ["a", "b"]}},
             {"key": "K-2", "fields": {"updated": "not a date", "points": None}},
             {"key": "K-3"}]
    raw = spark.createDataFrame([(json.dumps(i),) for i in items], "body string")
    records = raw.select(F.from_json("body", mapping_read_schema(mapping)).alias("r"))
    out = apply_mapping(records, "r", mapping)
    assert out.columns == ["ticket_key", "ticket"]
    assert out.schema["ticket"].dataType["updated"].dataType == T.TimestampNTZType()
    got = {r.ticket_key: r.ticket for r in out.collect()}
    assert got["K-1"].status.name == "Open" and got["K-1"].points == 2.5 and list(got["K-1"].labels) == ["a", "b"]
    assert got["K-1"].updated == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert got["K-2"].updated is None and got["K-2"].points is None and got["K-2"].status is None
    assert got["K-3"] is None


def test_repeated_records_map_each_element(spark):
    mapping = [{"fieldName": "id", "name": "ticket_id", "type": "INTEGER"},
               {"fieldName": "comments", "name": "notes", "mode": "REPEATED", "fields": [
                   {"fieldName": "by", "name": "author"},
                   {"fieldName": "at", "name": "at", "type": "DATE", "dateFormat": "%d.%m.%Y"}]}]
    items = [{"id": "7", "comments": [{"by": "a", "at": "02.01.2025"}, {"by": "b", "at": "31.02.2025"}]},
             {"id": "x", "comments": []}, {"id": "9"}]
    raw = spark.createDataFrame([(json.dumps(i),) for i in items], "body string")
    out = apply_mapping(raw.select(F.from_json("body", mapping_read_schema(mapping)).alias("r")), "r", mapping)
    got = {r.ticket_id: r.notes for r in out.collect()}
    assert [(n.author, n.at) for n in got[7]] == [("a", dt.date(2025, 1, 2)), ("b", None)]
    assert got[None] == [] and got[9] is None
