"""Bronze landing zone: reading stored envelopes and appending new ones.

Bronze is append-only JSON.  A Bronze file holds envelopes as JSON Lines (one
compact envelope per line); files written by the original single-poll ingester
hold one envelope each.  Only names ending in ``.json``, or in ``.txt`` as Spark's
text writer names them, are Bronze files, so leftover partial uploads
(``.json.tmp``) are never read.

Two physical forms are supported with the same parse:

* files under a folder (``read_bronze``, ``bronze_stream``), read with the text
  source so large files split across tasks and no schema inference pass runs;
* an object table with one row per stored object (``object_key``,
  ``last_modified``, ``content``), e.g. an object-store inventory
  (``bronze_from_objects``); each object's content is one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import is_json_object, parse_envelope

BRONZE_GLOB = "*.{json,txt}"

# A file source ignores files dated this far before the newest one it has seen.
# Restored or backfilled files keep old dates, so the limit lies beyond any history.
MAX_FILE_AGE = "36500d"

_ENVELOPE_FIELDS = ("source", "ingestion_timestamp", "raw_payload")


def _envelopes(df: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    env = parse_envelope(F.col(text))
    return df.select(*keep, *[env.getField(f).alias(f) for f in _ENVELOPE_FIELDS])


def bronze_from_objects(objects: DataFrame) -> DataFrame:
    """Stored objects -> typed envelopes, one row per non-empty ``.json`` object.

    Columns: ``object_key, source, ingestion_timestamp, raw_payload``.  A malformed
    object gives a row whose envelope fields are all NULL; an empty one gives none.
    """
    files = objects.where(F.col("object_key").endswith(".json") & (F.length("content") > 0))
    return _envelopes(files, "content", ("object_key",))


def _text_lines(reader, path: str) -> DataFrame:
    return (
        reader.format("text")
        .option("pathGlobFilter", BRONZE_GLOB)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .load(path)
    )


def _records(lines: DataFrame) -> DataFrame:
    """Lines that hold more than white space, without outer white space."""
    return lines.select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("last_modified"),
        F.trim(F.col("value"), F.lit(" \t\r")).alias("record"),
    ).where("record != ''")


def _lines_to_envelopes(lines: DataFrame) -> DataFrame:
    return _envelopes(_records(lines), "record", ("object_key", "last_modified"))


def bronze_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of every Bronze file under ``path`` as text, with its file in ``object_key``."""
    return _records(_text_lines(spark.read, path)).select("object_key", "record")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Every envelope of every Bronze file under ``path`` (recursively), typed.

    Columns: ``object_key`` (file path), ``last_modified``, ``source``,
    ``ingestion_timestamp``, ``raw_payload``.  Explicit schema, no inference.
    """
    return _lines_to_envelopes(_text_lines(spark.read, path))


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of ``read_bronze``: each Bronze file is picked up once, oldest first."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines_to_envelopes(_text_lines(reader, path))


def corrupt_objects(objects: DataFrame) -> DataFrame:
    """Non-empty ``.json`` objects whose content is not one JSON envelope, unchanged."""
    files = objects.where(F.col("object_key").endswith(".json") & (F.length("content") > 0))
    return files.where(~is_json_object(F.col("content"))).select("object_key", "last_modified", "content")


def append_envelopes(envelopes: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append envelope rows to Bronze as JSON Lines files.

    ``envelopes`` holds ``source``, ``ingestion_timestamp`` and ``raw_payload``
    (a VARIANT, so every field of the payload is kept) plus lineage columns.
    Append mode never touches earlier files, and each write names its files
    with a fresh job id, so names never collide.
    """
    if partition_by:
        # Contiguous key ranges per task: few files per folder, and a hot
        # folder is still split over several tasks.
        order = [F.col(c).asc_nulls_first() for c in partition_by]
        if "poll_id" in envelopes.columns:
            order.append(F.col("poll_id"))
        envelopes = envelopes.repartitionByRange(*order)
    writer = envelopes.write.mode("append").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_bronze_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Bronze read with the nested schema inferred from the files.

    This costs an extra pass over every file and types whole-number prices as
    integers; ``read_bronze`` with its declared schema is the production read.
    """
    return (
        spark.read.option("pathGlobFilter", BRONZE_GLOB)
        .option("recursiveFileLookup", "true")
        .json(path)
    )
