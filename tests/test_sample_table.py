"""The stored sample table is built once for each state of its input."""

import shutil
import tempfile

from strideline.plans import telemetry


def _files(df):
    return sorted(df.inputFiles())


def test_samples_are_parsed_again_only_when_the_telemetry_changes(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="it's-telemetry-")
    shutil.copy(f"{sf0001}/raw_streams.parquet", folder)
    first = telemetry.stored_samples(spark, folder)
    assert _files(telemetry.stored_samples(spark, folder)) == _files(first)
    half = spark.read.parquet(f"{sf0001}/raw_streams.parquet").limit(40)
    other = tempfile.mkdtemp(prefix="telemetry-")
    half.write.parquet(f"{other}/raw_streams.parquet")
    assert not set(_files(telemetry.stored_samples(spark, other))) & set(_files(first))
    half.write.mode("append").parquet(f"{other}/raw_streams.parquet")
    seen = _files(spark.table("strideline_activity_streams"))
    assert not set(_files(telemetry.stored_samples(spark, other))) & set(seen)
