"""The daily refresh and the incremental daily mart.

``refresh_all`` runs every loader in order (an error stops the run), then
rebuilds staging views and marts from the refreshed raw tables.
``catch_up_refresh`` does so for files of several days, one day at a time.
``incremental_daily_summary`` keeps the daily mart current by recomputing only
subjects whose inputs changed since the stored version.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import daily, regimes, staging, telemetry
from ..operators.keys import subject_list
from ..operators.load import training_load_features
from ..session import output_path
from ..sources.sinks import latest_version, materialize, new_version, write_mart
from ..sources.store import PARTITIONS, StoredTable
from ..sources.tables import RawTables
from .daily import daily_summary_of
from .ingest import load_activities, load_exports, load_pages, load_payloads
from .telemetry import pending_streams

#: The raw tables that the loaders keep current, in the order they run.
LOADED_TABLES = ["raw_sleep", "raw_readiness", "raw_activities", "raw_streams", "raw_heart_rate", "raw_body_composition"]
DAILY_INPUTS = ["raw_sleep", "raw_heart_rate", "raw_body_composition", "raw_activities"]


def load_landed(raw: RawTables) -> dict[str, DataFrame]:
    """Run every loader on the landed files of ``raw`` and return the six raw
    tables as they leave them.  A table for which nothing landed stays as it is."""
    feeds = {row.feed for row in raw.landed_pages.select("feed").distinct().collect()}
    for feed, table in (("sleep", "raw_sleep"), ("readiness", "raw_readiness")):
        if feed in feeds:
            load_pages(raw, feed, table)
    if "activities" in feeds:
        load_activities(raw)
    if "streams" in feeds:
        load_payloads(raw)
    if not raw.landed_exports.isEmpty():
        load_exports(raw)
    return {name: raw.table(name) for name in LOADED_TABLES}


def catch_up(raw: RawTables) -> RawTables:
    """Load the landed files of ``raw`` one calendar day after another, each
    load building on the tables that the day before left."""
    page_day, export_day = F.to_date("fetched_at"), F.to_date("exported_at")
    pages, exports = raw.landed_pages, raw.landed_exports
    days = pages.select(page_day.alias("day")).union(exports.select(export_day)).distinct()
    current = RawTables(raw.spark, raw.data_dir, raw.overrides)
    for day in sorted(row.day for row in days.collect()):
        current.overrides["landed_pages"] = pages.filter(page_day == F.lit(day))
        current.overrides["landed_exports"] = exports.filter(export_day == F.lit(day))
        load_landed(current)
    current.overrides |= {"landed_pages": pages, "landed_exports": exports}
    return current


def create_store(spark: SparkSession, data_dir: str, store: str, partitions: int = PARTITIONS) -> None:
    """Start a store with the tables of a plain folder.  Landed files stay
    where they land and are loaded with :func:`load_into_store`."""
    raw = RawTables(spark, data_dir)
    for name in [*LOADED_TABLES, "marked_changes", "life_events"]:
        StoredTable.create(store, name, raw.table(name), partitions)


def load_into_store(spark: SparkSession, landed_dir: str, store: str) -> None:
    """Load the files that landed in ``landed_dir`` into the store's tables, day
    by day.  Every job called on the store from then on reads them."""
    landed = RawTables(spark, landed_dir)
    catch_up(RawTables(spark, store, {"landed_pages": landed.landed_pages, "landed_exports": landed.landed_exports}))


def pending_streams_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next fetch list once all landed files are loaded: fetched activities
    leave it, and new ones join it.  Works on a store of its own."""
    store = output_path(spark, "stores", new_version())
    create_store(spark, data_dir, store, partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    load_into_store(spark, data_dir, store)
    return pending_streams(spark, store)


def catch_up_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on all landed files day by day, then rebuild the stored daily mart."""
    return write_mart(daily_summary_of(catch_up(RawTables(spark, data_dir))), "daily_health_summary")


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loaders in order, then rebuild staging views and marts.

    Loaders: sleep and readiness pages, activity lists, stream payloads, heart
    rate and body composition exports.  The following steps read what they
    leave.  Staging results are published as temporary views (``stg_sleep``
    ...), marts as stored tables.  Returns one row per step with the table it
    produced and its row count."""
    fresh = load_landed(RawTables(spark, data_dir))
    steps = [(i, "load", table) for i, table in enumerate(LOADED_TABLES, 1)]

    cur = RawTables(spark, data_dir, fresh)
    views = {
        "stg_sleep": staging.stage_sleep(cur.raw_sleep),
        "stg_readiness": staging.stage_readiness(cur.raw_readiness),
        "stg_activities": staging.stage_activities(cur.raw_activities),
        "stg_heart_rate": staging.stage_heart_rate(cur.raw_heart_rate),
        "stg_body_composition": staging.stage_body_composition(cur.raw_body_composition),
        "stg_activity_streams": materialize(telemetry.activity_streams(cur.raw_streams), "activity-streams"),  # read four times
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        steps.append((len(steps) + 1, "view", name))

    marts: dict[str, DataFrame] = {}
    marts["daily_health_summary"] = write_mart(
        daily.daily_health_summary(views["stg_sleep"], views["stg_heart_rate"], views["stg_body_composition"],
                                   views["stg_activities"]), "daily_health_summary")
    marts["regime_labels"] = write_mart(regimes.label_regimes(marts["daily_health_summary"], cur.marked_changes),
                                        "regime_labels")
    marts["training_load_features"] = write_mart(training_load_features(marts["regime_labels"]),
                                                 "training_load_features")
    samples = views["stg_activity_streams"]
    targets = telemetry.backfill_targets(samples, views["stg_activities"])
    near = telemetry.readings_near(targets, telemetry.watch_readings(cur.raw_heart_rate))
    with_hr = telemetry.streams_with_hr(samples, telemetry.nearest_reading(targets, near))
    eligible = telemetry.eligible_runs(views["stg_activities"], telemetry.activity_coverage(with_hr))
    marts["run_samples"] = write_mart(telemetry.run_samples(eligible, with_hr), "run_samples")
    for name in marts:
        steps.append((len(steps) + 1, "mart", name))

    tables = {**fresh, **views, **marts}
    counted = [(i, kind, name, tables[name].count()) for i, kind, name in steps]
    return spark.createDataFrame(counted, "step int, kind string, name string, rows bigint")


# --- incremental daily mart -------------------------------------------------

INCREMENTAL_COLUMNS = list(daily.DAILY_SUMMARY_COLUMNS)
#: The source text of exported readings, which no daily figure uses.
UNREAD_COLUMNS = {"raw_heart_rate": {"raw_json"}, "raw_body_composition": {"raw_json"}}


def input_fingerprints(raw: RawTables, tables: list[str] = DAILY_INPUTS) -> DataFrame:
    """Per subject and input table: row count and the sum of 64-bit row hashes.

    Any added, removed or changed row changes one of the two, so comparing
    fingerprints finds the subjects whose inputs changed.  Both are map-side
    aggregates: one pass over each table, one small row per subject."""
    parts = []
    for t in tables:
        df = raw.table(t)
        h = F.xxhash64(*[F.col(c) for c in df.columns if c not in UNREAD_COLUMNS.get(t, ())])
        parts.append(df.groupBy("subject_id").agg(
            F.lit(t).alias("input_table"), F.count(F.lit(1)).alias("n_rows"),
            F.sum(h.cast("decimal(38,0)")).cast("string").alias("hash_sum")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_subjects(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Subjects whose fingerprint differs, appeared or disappeared."""
    if old is None:
        return new.select("subject_id").distinct()
    keys = ["subject_id", "input_table"]
    j = old.alias("o").join(new.alias("n"), keys, "full")
    diff = (F.col("o.n_rows").isNull() | F.col("n.n_rows").isNull()
            | (F.col("o.n_rows") != F.col("n.n_rows")) | (F.col("o.hash_sum") != F.col("n.hash_sum")))
    return j.filter(diff).select("subject_id").distinct()


def refresh_daily_incrementally(spark: SparkSession, raw: RawTables, state_dir: str) -> DataFrame:
    """Bring the stored daily mart under ``state_dir`` up to date with ``raw``.

    Only subjects with changed inputs are recomputed, over their whole history
    (forward fills and sport lists included); other subjects' rows are carried
    over unchanged.  Each run first stores the fingerprints of what it is about
    to read, then the mart that names them; a run that stops in between leaves
    the last mart current.  A run without new input reuses that mart as it is."""
    seen = f"{state_dir}/fingerprints/{new_version()}"
    input_fingerprints(raw).write.parquet(seen)
    new_fp = spark.read.parquet(seen)
    prev = latest_version(spark, f"{state_dir}/mart")
    old_mart = spark.read.parquet(prev) if prev else None
    old_fp = spark.read.parquet(f"{state_dir}/fingerprints/{old_mart.first().fingerprints}") if prev and not old_mart.isEmpty() else None
    changed = changed_subjects(old_fp, new_fp)
    if old_fp is not None and changed.isEmpty():
        return old_mart.select(*INCREMENTAL_COLUMNS)
    changed = subject_list(changed)
    only = {t: raw.table(t).join(changed, "subject_id", "left_semi") for t in DAILY_INPUTS}
    fresh = daily.daily_health_summary(
        staging.stage_sleep(only["raw_sleep"]), staging.stage_heart_rate(only["raw_heart_rate"]),
        staging.stage_body_composition(only["raw_body_composition"]),
        staging.stage_activities(only["raw_activities"])).select(*INCREMENTAL_COLUMNS)
    if old_mart is not None:
        kept = old_mart.select(*INCREMENTAL_COLUMNS).join(changed, "subject_id", "left_anti")
        fresh = kept.unionByName(fresh)
    out = f"{state_dir}/mart/{new_version()}"
    fresh.withColumn("fingerprints", F.lit(seen.rpartition("/")[2])).write.parquet(out)
    return spark.read.parquet(out).select(*INCREMENTAL_COLUMNS)


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a daily mart for ``data_dir`` current, recomputing changed subjects
    only.  The result is the whole mart, as a full rebuild would give it."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return refresh_daily_incrementally(spark, RawTables(spark, data_dir), output_path(spark, "incremental", key))
