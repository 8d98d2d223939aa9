"""Readers for snapshot exports and landed change files.

Both read under a declared schema and never infer one. CSV fields bind by position:
missing fields are NULL, extra ones are dropped, and no row is left out for a bad field.

* Snapshots: a header line per file (skipped whatever its names) and ``;``. Lines of
  nothing but white space are skipped.
* Change files: no header and ``,``, so a stray header line reads as a row and a
  ``;``-separated line lands whole in the first column. Only empty lines are skipped.

Both use RFC 4180 quoting: a field that starts with a double quote may hold the
separator, and a doubled quote inside it stands for one.

Values are taken in one form only. Integers are whole decimal numbers; timestamps without
zone are ``yyyy-MM-dd HH:mm:ss`` with up to six digits of fraction, the same with ``T``,
or a bare date. Spark's own reader also takes parts of dates and single digits, which
turns damaged values into wrong ones; here they are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import TableSpec

SNAPSHOT_CSV_OPTIONS = {"header": "true", "sep": ";", "escape": '"', "mode": "PERMISSIVE"}
CHANGE_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# Provenance columns added to change rows from the file source's metadata.
FILE_PATH, FILE_TIME = "_file", "_file_time"


INTEGER = r"^-?[0-9]+$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?$"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_lock = Lock()
_running: dict[SparkSession, tuple[int, str]] = {}


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark looks up many files in a few tasks for each core, not in one task for each file.

    The session gets its own setting back when the last of several jobs at once has left.
    """
    with _lock:
        jobs, before = _running.get(spark) or (0, spark.conf.get(LISTING_TASKS))
        _running[spark] = jobs + 1, before
        spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        with _lock:
            jobs, before = _running.pop(spark)
            if jobs > 1:
                _running[spark] = jobs - 1, before
            else:
                spark.conf.set(LISTING_TASKS, before)


def as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])


def parsed(value: Column, dtype: T.DataType) -> Column:
    """A field's text as a value; empty text and other forms than the ones taken are NULL."""
    if isinstance(dtype, T.StringType):
        return F.nullif(value, F.lit(""))
    pattern = {T.IntegerType: INTEGER, T.LongType: INTEGER, T.TimestampNTZType: TIMESTAMP}.get(type(dtype))
    found = value.try_cast(dtype)
    return found if pattern is None else F.when(value.rlike(pattern), found)


def parse_fields(line: Column, schema: T.StructType, **options: str) -> Column:
    """The fields of a CSV line as a struct of text, bound to ``schema`` by position."""
    return F.from_csv(line, as_text(schema).simpleString()[len("struct<") : -1].replace(":", " "), {**CHANGE_CSV_OPTIONS, **options})


def read_snapshot(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv", **options: str
) -> DataFrame:
    """A snapshot export under ``schema``; CSV defaults to a header line and ``;``."""
    if fmt != "csv":
        return spark.read.format(fmt).schema(schema).options(**options).load(path)
    rows = spark.read.schema(as_text(schema)).options(**{**SNAPSHOT_CSV_OPTIONS, **options}).csv(path)
    return rows.select(*[parsed(F.col(f.name), f.dataType).alias(f.name) for f in schema])


def read_change_files(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv", **options: str
) -> DataFrame:
    """A stream of change rows from files as they land under ``path``.

    Each row also carries ``_file`` (the file it came from) and ``_file_time``
    (the file's modification time, i.e. when it landed). Files are discovered
    once each; the streaming checkpoint records which were read. ``maxFileAge``
    is raised so that a file landing with an old modification time is still
    picked up.
    """
    return _change_rows(spark.readStream.option("maxFileAge", "36500d"), path, schema, fmt, options)


def read_change_batch(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv", **options: str
) -> DataFrame:
    """The same rows as ``read_change_files``, read once as a batch."""
    return _change_rows(spark.read, path, schema, fmt, options)


def _change_rows(reader, path: str, schema: T.StructType, fmt: str, options: dict[str, str]) -> DataFrame:
    source = F.col("_metadata.file_path").alias(FILE_PATH), F.col("_metadata.file_modification_time").alias(FILE_TIME)
    if fmt != "csv":
        return reader.format(fmt).schema(schema).options(**options).load(path).select("*", *source)
    lines = reader.format("text").options(**options).load(path).where(F.col("value") != "")
    fields = lines.select(parse_fields(F.col("value"), schema, **options).alias("fields"), *source)
    return fields.select(*[parsed(F.col("fields")[f.name], f.dataType).alias(f.name) for f in schema], FILE_PATH, FILE_TIME)


def change_file_report(files: DataFrame, spec: TableSpec) -> DataFrame:
    """What a merge can use of landed change files, and how many values their parsing loses.

    ``files`` has the whole text of each file as ``body``. Its other columns are returned
    with ``lines`` (rows), ``usable_lines`` (with a key and exactly ``I``, ``U`` or ``D``)
    and ``lost_values`` (fields with text that are no integer or timestamp). An empty file
    has a row of zeros. A wrong separator or a header shows as lines that can't be used.
    Each file is counted on its own, so nothing is shuffled.
    """
    fields = F.transform(F.filter(F.split("body", "\r\n|\r|\n"), lambda line: line != ""), lambda line: parse_fields(line, spec.schema))
    typed = [f for f in spec.schema if not isinstance(f.dataType, T.StringType)]

    def usable(row: Column) -> Column:
        return F.coalesce((row[spec.key] != "") & row[spec.op_column].isin("I", "U", "D"), F.lit(False))

    def lost(row: Column) -> Column:
        bad = [F.coalesce((row[f.name] != "") & parsed(row[f.name], f.dataType).isNull(), F.lit(False)).cast("long") for f in typed]
        return reduce(Column.__add__, bad, F.lit(0).cast("long"))

    return files.withColumn("body", fields).select(
        *[c for c in files.columns if c != "body"],
        F.size("body").cast("long").alias("lines"),
        F.size(F.filter("body", usable)).cast("long").alias("usable_lines"),
        F.aggregate("body", F.lit(0).cast("long"), lambda total, row: total + lost(row)).alias("lost_values"),
    )
