"""Tables of a store are changed partition by partition and read by later jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from strideline.session import output_path
from strideline.sources import exports
from strideline.sources.sinks import new_version
from strideline.sources.store import MOST_APPENDS, StoredTable
from strideline.sources.tables import schema_of

T0 = dt.datetime(2026, 4, 2)


def rows_of(df):
    return sorted(map(str, df.collect()))


def parquet_files(folder):
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


@pytest.fixture
def store(spark):
    return output_path(spark, "test-stores", new_version()).removeprefix("file://")


def test_one_subject_rewrites_one_partition(spark, store):
    rows = spark.range(1000).select((F.col("id") % 100).alias("subject_id"), "id")
    StoredTable.create(store, "t", rows, partitions=16)
    before = parquet_files(f"{store}/t/parts")
    table = StoredTable.find(spark, store, "t", rows.schema)
    assert rows_of(table.read()) == rows_of(rows)
    one = spark.createDataFrame([(7,)], "subject_id long")
    changed = table.rewrite(one, lambda old: old.withColumn("id", F.when(F.col("subject_id") == 7, -F.col("id")).otherwise(F.col("id"))))
    want = rows.withColumn("id", F.when(F.col("subject_id") == 7, -F.col("id")).otherwise(F.col("id")))
    assert rows_of(changed) == rows_of(StoredTable.find(spark, store, "t", rows.schema).read()) == rows_of(want)
    new = parquet_files(f"{store}/t/parts") - before
    assert len({os.path.dirname(f) for f in new}) == 1 and before < parquet_files(f"{store}/t/parts")


def test_emptied_and_empty_tables(spark, store):
    rows = spark.range(10).select(F.col("id").alias("subject_id"))
    StoredTable.create(store, "t", rows, partitions=3)
    assert StoredTable.find(spark, store, "t", rows.schema).rewrite(rows, lambda old: old.limit(0)).count() == 0
    table = StoredTable.find(spark, store, "t", rows.schema)
    assert table.partitions == 3 and table.append(rows).count() == 10
    assert table.rewrite(rows.limit(0), lambda old: old.limit(0)).count() == 10
    assert StoredTable.find(spark, store, "missing", rows.schema) is None


def test_many_appends_are_written_anew(spark, store):
    row = spark.createDataFrame([(1, 0)], "subject_id long, n int")
    table = StoredTable.create(store, "t", row, partitions=2)
    for _ in range(MOST_APPENDS + 2):
        table.append(row)
    table = StoredTable.find(spark, store, "t", row.schema)
    assert table.read().count() == MOST_APPENDS + 3
    assert max(map(len, table.versions.values())) < 5


def test_export_is_parsed_in_pieces(spark):
    record = ('<Record type="HKQuantityTypeIdentifierHeartRate" sourceName="a &gt; b" unit="count/min" value="{}" creationDate="2026-01-05 07:12:09 -0600" '
              'startDate="2026-01-05 07:12:09 -0600" endDate="2026-01-05 07:12:09 -0600"><MetadataEntry key="x>y" value="/>"/></Record>\n')
    # A made-up export with nested records, a comment and a record in literal text.
    body = ('<?xml version="1.0"?>\n<!DOCTYPE HealthData [\n<!ELEMENT HealthData (Record*)>\n]>\n<HealthData locale="en">'
            + "".join(record.format(i) for i in range(50)) + f"<!-- {record.format(98)} --><Correlation>{record.format(99)}</Correlation><Me/>"
            + "".join(record.format(i) for i in range(50, 60)) + "</HealthData>\n")
    table = spark.createDataFrame([("a", 1, T0, body), ("b", 2, T0, body[:5000]), ("c", 3, T0, "<HealthData/>"), ("d", 4, T0, "")], schema_of("landed_exports"))
    parsed = exports.parse_exports(table, piece_chars=1000)
    assert parsed.filter("subject_id = 1").count() > 10
    assert sorted(int(r.value) for r in exports.export_records(parsed.filter("subject_id = 1")).collect()) == list(range(60))
    assert {r.subject_id for r in exports.malformed_exports(parsed).collect()} == {2, 4}
    assert {r.subject_id for r in exports.latest_exports(parsed).collect()} == {1, 3}
