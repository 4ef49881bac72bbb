"""Reader for full XML health exports (``landed_exports``).

Each export is one document with ``Record`` elements directly under the root
``HealthData`` element, often of several gigabytes.  One pass over the text cuts
it between elements of the root.  The pieces are spread over the cluster, and
each is parsed once with ``from_xml`` and an explicit schema that holds only the
root's ``Record`` children, so records nested inside ``Correlation`` elements are
not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .sinks import materialize

ROOT = "HealthData"
PIECE_CHARS = 1_000_000  # a piece ends at the first element of the root beyond this
#: A comment, literal text, an instruction or a tag; quoted attribute values may hold any sign.
MARKUP = re.compile(r"""<(?:!--.*?-->|!\[CDATA\[.*?\]\]>|\?.*?\?>|(/?)([^\s<>/!?"']++)(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>)""", re.S)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}
RECORD_SCHEMA = (
    "Record array<struct<_type string, _sourceName string, _unit string, _creationDate string, "
    "_startDate string, _endDate string, _value string>>"
)
HEART_RATE_TYPE = "HKQuantityTypeIdentifierHeartRate"
# Body-composition record types read from exports.
BODY_TYPES = (
    "HKQuantityTypeIdentifierBodyMass",
    "HKQuantityTypeIdentifierBodyMassIndex",
    "HKQuantityTypeIdentifierLeanBodyMass",
    "HKQuantityTypeIdentifierBodyFatPercentage",
)


def root_pieces(body: str | None, piece_chars: int) -> Iterator[tuple[str, bool]]:
    """The content of the root element in pieces that hold whole elements, and
    whether the document's tags open and close as they should.

    Every document gives at least one piece, so an export without records is
    known to have landed."""
    depth, start, sound = 0, 0, False
    for tag in MARKUP.finditer(body or ""):
        name = tag.group(2)
        if name is None:
            continue
        if tag.group(1):
            depth -= 1
            if depth == 0:
                sound = name == ROOT and not body[tag.end():].strip()
                yield body[start:tag.start()], sound
                return
        elif tag.group().endswith("/>"):
            if depth == 0:
                yield "", name == ROOT and not body[tag.end():].strip()
                return
        else:
            depth += 1
            if depth == 1:
                if name != ROOT:
                    break
                start = tag.end()
                continue
        if depth == 1 and tag.end() - start >= piece_chars:
            yield body[start:tag.end()], True
            start = tag.end()
    yield "", False


def _split(batches: Iterator[pa.RecordBatch], piece_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            known = batch.slice(row, 1)
            for part, (text, sound) in enumerate(root_pieces(known.column(3)[0].as_py(), piece_chars)):
                yield pa.RecordBatch.from_arrays([*known.columns[:3], pa.array([part], pa.int32()), pa.array([f"<{ROOT}>{text}</{ROOT}>"]), pa.array([sound])],
                                                 ["subject_id", "file_name", "exported_at", "part", "piece", "sound"])


def parse_exports(exports: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Every export parsed once, one row for each piece: ``subject_id, file_name,
    exported_at``, the root's ``records`` in it and whether it is ``sound``.

    The table is written, so loaders of several record types share it."""
    ship_package(exports.sparkSession)
    pieces = exports.select("subject_id", "file_name", "exported_at", "body").mapInArrow(
        lambda batches: _split(batches, piece_chars),
        "subject_id bigint, file_name string, exported_at timestamp_ntz, part int, piece string, sound boolean")
    # The column of damaged text must come last, or all others are null.
    doc = F.from_xml("piece", f"{RECORD_SCHEMA}, _corrupt_record string", XML_OPTIONS)
    parsed = pieces.repartition("file_name", "part").withColumn("doc", doc)
    return materialize(parsed.select("subject_id", "file_name", "exported_at", F.col("doc.Record").alias("records"),
                                     (F.col("sound") & F.col("doc._corrupt_record").isNull()).alias("sound")), "parsed-exports")


def export_files(parsed: DataFrame) -> DataFrame:
    """One row per export file, and whether all of it is ``sound``."""
    return parsed.groupBy("subject_id", "file_name", "exported_at").agg(F.min("sound").alias("sound"))


def latest_exports(parsed: DataFrame) -> DataFrame:
    """``subject_id`` and ``file_name`` of each subject's newest sound export
    (ties: the greater file name)."""
    newest = export_files(parsed).filter("sound").groupBy("subject_id").agg(F.max(F.struct("exported_at", "file_name")).alias("n"))
    return newest.select("subject_id", F.col("n.file_name").alias("file_name"))


def malformed_exports(parsed: DataFrame) -> DataFrame:
    """``file_name``, ``subject_id`` and ``reason`` of exports that are cut off or not well-formed."""
    return export_files(parsed).filter("not sound").select(
        "file_name", "subject_id", F.lit("export is not a well-formed document").alias("reason"))


def export_records(parsed: DataFrame) -> DataFrame:
    """Root-level records: ``subject_id`` and the attribute texts."""
    return (parsed.select("subject_id", F.explode("records").alias("r"))
            .select("subject_id", *[F.col(f"r._{a}").alias(a) for a in
                                    ("type", "sourceName", "unit", "creationDate", "startDate", "endDate",
                                     "value")]))


def local_wall_clock(text: Column) -> Column:
    """``2026-01-05 07:12:09 -0600`` as the wall-clock ``timestamp_ntz``, offset dropped."""
    return F.to_timestamp_ntz(F.substring(text, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))


def heart_rate_rows(records: DataFrame, run_ts: Column) -> DataFrame:
    """raw_heart_rate rows from heart-rate records; a record without a value
    fails the job."""
    hr = records.filter(F.col("type") == HEART_RATE_TYPE)
    rid = F.concat(F.col("startDate"), F.lit("_"), F.col("sourceName"))
    value = F.when(F.col("value").isNull(),
                   F.raise_error(F.lit("heart-rate record without value in export"))).otherwise(F.col("value"))
    raw = F.to_json(F.struct(rid.alias("id"), F.col("sourceName").alias("source"),
                             F.col("startDate").alias("start_date"), F.col("endDate").alias("end_date"),
                             F.col("value").alias("heart_rate"), F.col("unit").alias("unit"),
                             F.col("creationDate").alias("creation")))
    return hr.select(
        "subject_id", rid.alias("id"), F.col("sourceName").alias("source"),
        local_wall_clock(F.col("startDate")).alias("start_date"),
        local_wall_clock(F.col("endDate")).alias("end_date"),
        value.cast("double").alias("heart_rate"),
        "unit",
        local_wall_clock(F.col("creationDate")).alias("creation"),
        raw.alias("raw_json"),
        run_ts.cast("timestamp_ntz").alias("loaded_at"),
    )


def body_composition_rows(records: DataFrame, run_ts: Column) -> DataFrame:
    """raw_body_composition rows from the four body record types; a missing or
    empty value becomes null, units are kept as given."""
    body = records.filter(F.col("type").isin(*BODY_TYPES))
    rid = F.concat(F.col("startDate"), F.lit("_"), F.col("sourceName"), F.lit("_"), F.col("type"))
    raw = F.to_json(F.struct(F.col("type").alias("type"), F.col("sourceName").alias("source"),
                             F.col("startDate").alias("start_date"), F.col("endDate").alias("end_date"),
                             F.col("value").alias("value"), F.col("unit").alias("unit"),
                             F.col("creationDate").alias("creation"), rid.alias("id")))
    return body.select(
        "subject_id", rid.alias("id"), "type", F.col("sourceName").alias("source"),
        local_wall_clock(F.col("startDate")).alias("start_date"),
        local_wall_clock(F.col("endDate")).alias("end_date"),
        F.nullif(F.col("value"), F.lit("")).try_cast("double").alias("value"),
        "unit",
        local_wall_clock(F.col("creationDate")).alias("creation"),
        raw.alias("raw_json"),
        run_ts.cast("timestamp_ntz").alias("loaded_at"),
    )
