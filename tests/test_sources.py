"""Sources on small built inputs: delimited lines with quoting edge cases, landed API bodies,
metadata documents with varying field names, schema discovery and source-side filters."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F, types as T

from flowload.sources import tables
from flowload.sources.files import parse_delimited_lines, read_json_lines, write_json_lines
from flowload.spec import DateRange, TableSpec

CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("signup_date", T.DateType()),
    T.StructField("balance", T.DecimalType(12, 2)), T.StructField("notes", T.StringType()),
])

# Made-up records for the test, each with the verdict a parser must reach.
CSV_LINES = [
    ('1,a@x.io,DE,2025-01-02,10.50,plain', True),
    ('2,"b@x.io",FR,2025-01-03,,"has, comma"', True),
    ('3,c@x.io,,2025-01-04,1.00,"say ""hi"""', True),
    ('4,d@x.io,US,2025-01-05,2.00,"line\nbreak"', True),
    ('5,e@x.io,US,2025-01-06,3.00', False),                  # short row
    ('6,f@x.io,US,2025-01-07,4.00,n,extra', False),          # long row
    ('7,g@x.io,US,2025-01-08,n/a,notes', False),             # balance not a number
    ('8,h@x.io,US,31/02/2025,5.00,notes', False),            # date in another format
    ('9,i@x.io,US,2025-02-31,5.00,notes', False),            # no such day
    ('x10,j@x.io,US,2025-01-09,6.00,notes', False),          # id not a number
    ('11,"k@x.io,US,2025-01-10,7.00,open quote', False),     # quote never closed
    ('12,l"@x.io,US,2025-01-11,8.00,stray quote', False),    # quote inside an unquoted field
    ('\x00\x01\xff garbage', False),
]


def test_delimited_lines_verdicts(spark):
    lines = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CSV_LINES)], "n int, line string")
    got = {r.n: r for r in parse_delimited_lines(lines, "line", CSV_SCHEMA, keep=["n"]).collect()}
    for i, (text, good) in enumerate(CSV_LINES):
        assert got[i]._bad == (not good), text
    assert got[1].balance is None and got[1].notes == "has, comma" and got[1].email == "b@x.io"
    assert got[2].country is None and got[2].notes == 'say "hi"'
    assert got[3].notes == "line\nbreak"
    assert got[0].signup_date == dt.date(2025, 1, 2) and float(got[0].balance) == 10.5


def test_jagged_and_unknown_values_allowed(spark):
    lines = spark.createDataFrame([("5,e@x.io,US,2025-01-06,3.00",), ("6,f,US,2025-01-07,4.00,n,extra",)], "line string")
    verdicts = [r._bad for r in parse_delimited_lines(lines, "line", CSV_SCHEMA, allow_jagged_rows=True,
                                                      ignore_unknown_values=True).collect()]
    assert verdicts == [False, False]


def test_json_lines_round_trip_keeps_text_and_microseconds(spark, tmp_path):
    rows = [(1, "  padded ", "multi\nline", dt.datetime(2025, 1, 2, 3, 4, 5, 678901)),
            (2, None, "Zoë Ångström 東京", None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, ts timestamp_ntz")
    path = write_json_lines(df, str(tmp_path / "json"))
    assert sorted(read_json_lines(spark, path, df.schema).collect()) == sorted(df.collect())


POST = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
                     T.StructField("tags", T.ArrayType(T.StringType()))])


def test_table_sources(spark, tmp_path):
    base = str(tmp_path)
    spark.range(5).write.parquet(f"{base}/a.parquet")
    spark.range(3).write.parquet(f"{base}/b.parquet")
    specs = [TableSpec(name="a"), TableSpec(name="b"), TableSpec(name="missing", is_selected=False)]
    counts = {r.table_name: r.row_count for r in tables.table_counts(tables.read_tables(spark, base, specs)).collect()}
    assert counts == {"a": 5, "b": 3}


def test_parameters_filters_and_reports(spark):
    df = spark.createDataFrame([(i, i % 4 if i % 5 else None) for i in range(40)], "id bigint, acc bigint")
    expected = sorted(r.id for r in df.where(F.col("acc").isin(1, 2)).collect())
    assert sorted(r.id for r in tables.apply_parameters(df, "acc", [1, 2, None]).collect()) == expected
    many = [1, 2] + list(range(1000, 3000))
    assert sorted(r.id for r in tables.apply_parameters(df, "acc", many).collect()) == expected
    values = spark.createDataFrame([(1,), (2,), (2,)], "value bigint")
    assert sorted(r.id for r in tables.apply_parameters(df, "acc", values).collect()) == expected
    assert tables.apply_parameters(df, "acc", 3).count() == df.where("acc = 3").count()
    assert tables.filter_rows(df, "  ").count() == 40
    assert tables.filter_rows(df, "acc > 2").count() == df.where("acc > 2").count()
    with pytest.raises(tables.SourceError, match="nope"):
        tables.read_report({"r": df}, "nope")
    bound = tables.read_query(spark, "select id from {t} where acc = :a", {"a": 1}, t=df)
    assert bound.count() == df.where("acc = 1").count()


def test_report_entities_each_with_own_spec(spark):
    from flowload.spec import RunningNumber
    days = spark.createDataFrame([(i, dt.datetime(2025, 6, 1) + dt.timedelta(days=i)) for i in range(10)],
                                 "id bigint, day timestamp_ntz")
    landed = {"daily": days, "totals": days, "unused": days}
    specs = [TableSpec(name="daily", extract_method="incremental", incremental_field="day",
                       date_range=DateRange(start_date="2025-06-03", end_date="2025-06-05"), target_table="ads_daily"),
             TableSpec(name="totals", extract_method="incremental", incremental_field="id",
                       running_number=RunningNumber(start_value=7)),
             TableSpec(name="unused", is_selected=False), TableSpec(name="never_landed", is_selected=False)]
    got = tables.read_report_entities(landed, specs, as_of="2025-07-01", prefix="raw_")
    assert sorted(got) == ["raw_ads_daily", "raw_totals"]
    assert sorted(r.id for r in got["raw_ads_daily"].collect()) == [2, 3]
    assert sorted(r.id for r in got["raw_totals"].collect()) == [7, 8, 9]
    with pytest.raises(tables.SourceError, match="missing"):
        tables.read_report_entities(landed, [TableSpec(name="missing")])


def test_very_long_quoted_field_parses_in_linear_time(spark):
    # made-up records: a 300,000-character quoted note, and the same note never closed
    note = "word, " * 50000
    lines = spark.createDataFrame([(1, f'1,a@x.io,DE,2025-01-02,1.00,"{note}"'), (2, f'2,b@x.io,DE,2025-01-02,1.00,"{note}')],
                                  "n int, line string")
    got = {r.n: r for r in parse_delimited_lines(lines, "line", CSV_SCHEMA, keep=["n"]).collect()}
    assert not got[1]._bad and got[1].notes == note
    assert got[2]._bad


def test_split_keeps_empty_fields_at_both_ends(spark):
    from flowload.functions.csvfields import split_fields
    cases = {",a": ["", "a"], ",,": ["", "", ""], "a,": ["a", ""], "": [""], ',""': ["", '""'], ",": ["", ""],
             '"a,b",,"c""d"': ['"a,b"', "", '"c""d"'], "a": ["a"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: list(r.f) for r in df.select("line", split_fields(F.col("line")).alias("f")).collect()}
    assert got == cases


def test_delimited_files_with_load_rules(spark, tmp_path):
    from flowload.operators.load import split_bad_records
    from flowload.sources.files import read_delimited_checked
    path = tmp_path / "accounts.csv"
    # made-up records for the test
    path.write_text('id,email,country,signup_date,balance,notes\n'
                    '1,a@x.io,DE,2025-01-02,1.50,"two\nlines"\n'
                    '2,b@x.io,FR,2025-01-03,2.00\n'                 # short
                    '3,c@x.io,US,2025-01-04,3.00,n,extra\n'         # long
                    '4,d@x.io,US,2025-01-05,n/a,notes\n'            # bad balance
                    '5,e@x.io,US,2025-01-06,,"say ""hi"""\n')
    strict = {r.id: r._bad for r in read_delimited_checked(spark, str(path), CSV_SCHEMA).collect()}
    assert strict == {1: False, 2: True, 3: True, 4: True, 5: False}
    rows = read_delimited_checked(spark, str(path), CSV_SCHEMA, allow_jagged_rows=True, ignore_unknown_values=True)
    got = {r.id: (r._bad, r.notes) for r in rows.collect()}
    assert got[1] == (False, "two\nlines") and got[2] == (False, None) and got[3][0] is False
    assert got[5] == (False, 'say "hi"')
    assert sum(1 for r in rows.collect() if r._bad) == 1
    good, bad = split_bad_records(rows, F.col("_bad"), 1)
    assert good.count() == 4 and bad.count() == 1
    with pytest.raises(Exception):
        split_bad_records(rows, F.col("_bad"), 0)
