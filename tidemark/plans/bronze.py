"""Bronze jobs: load a snapshot, then keep merging landed change files.

``ingest_bronze`` is the daily job. When the table is missing it starts a new
table incarnation (with a fresh streaming checkpoint) and loads the snapshot;
in every case it then streams all change files that landed since the last run
and merges them, one committed version per run, and waits for the stream to
drain (``availableNow``). A run with no new file commits nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import few_listing_tasks, read_change_files, read_snapshot
from tidemark.sources.versioned import Commit, VersionedTable
from tidemark.spec import TableSpec
from tidemark.streaming.bronze import BronzeSink

Snapshot = DataFrame | str | Callable[[], DataFrame]


def overwrite_table(spark: SparkSession, rows: DataFrame, table_dir: str, schema) -> Commit:
    """Replace a table's contents with ``rows``.

    The rows are written as a new version of a new incarnation: readers see
    the old contents until the commit and the new contents after it, never a
    mix, and followers of the change feed know to rebuild.
    """
    table = VersionedTable(spark, table_dir, schema)
    latest = table.latest()
    version = 0 if latest is None else latest.version + 1
    return table.write_rows(rows.select(*table.columns), version, "overwrite", uuid.uuid4().hex)


def _snapshot_rows(spark: SparkSession, spec: TableSpec, snapshot: Snapshot, fmt: str, options: dict) -> DataFrame:
    if isinstance(snapshot, DataFrame):
        return snapshot
    if isinstance(snapshot, str):
        return read_snapshot(spark, snapshot, spec.schema, fmt, **options)
    return snapshot()


def full_load(
    spark: SparkSession,
    spec: TableSpec,
    snapshot: Snapshot,
    table_dir: str,
    fmt: str = "csv",
    **options: str,
) -> Commit:
    """Load a snapshot into the bronze table as it is: no filter, no deduplication."""
    rows = _snapshot_rows(spark, spec, snapshot, fmt, options)
    return overwrite_table(spark, rows.select(*spec.columns), table_dir, spec.schema)


@dataclass
class BronzeJob:
    """The daily bronze job of one table.

    ``after_run`` is called after every merge, so that a silver job can follow each one
    even when the bronze job catches up on several days.
    """

    spec: TableSpec
    table_dir: str
    changes_path: str
    snapshot: Snapshot
    change_format: str = "parquet"
    change_options: dict | None = None
    snapshot_format: str = "csv"
    snapshot_options: dict | None = None
    checkpoint_root: str | None = None
    split_by: str | None = "landing_date"
    insert_overwrites: bool = False
    landing_tz: str = "UTC"
    after_run: Callable[[SparkSession], object] | None = None

    def table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.table_dir, self.spec.schema)

    def checkpoint(self, incarnation: str) -> str:
        root = self.checkpoint_root or f"{self.table_dir}/_checkpoints"
        return f"{root.rstrip('/')}/{incarnation}"

    def change_schema(self):
        with_provenance = self.change_format != "csv"
        return self.spec.change_schema(with_provenance)

    def sink(self) -> BronzeSink:
        return BronzeSink(self.spec, self.table_dir, self.split_by, self.insert_overwrites, self.landing_tz, self.after_run)

    def run(self, spark: SparkSession, sink: Callable | None = None) -> VersionedTable:
        """Load the snapshot if bronze is missing, then merge every newly landed file."""
        table = self.table(spark)
        if not table.exists():
            # A new incarnation gets a checkpoint folder of its own, so every
            # change file is read again after the snapshot load.
            full_load(spark, self.spec, self.snapshot, self.table_dir, self.snapshot_format, **(self.snapshot_options or {}))
        head = table.latest()
        stream = read_change_files(
            spark, self.changes_path, self.change_schema(), self.change_format, **(self.change_options or {})
        )
        with few_listing_tasks(spark):
            query = (
                stream.writeStream.foreachBatch(sink or self.sink())
                .option("checkpointLocation", self.checkpoint(head.incarnation))
                .trigger(availableNow=True)
                .queryName(f"bronze_{self.spec.name}_{uuid.uuid4().hex[:8]}")
                .start()
            )
            query.awaitTermination()
        return table


def ingest_bronze(spark: SparkSession, job: BronzeJob) -> VersionedTable:
    """Run the daily bronze job once; returns the table."""
    return job.run(spark)
