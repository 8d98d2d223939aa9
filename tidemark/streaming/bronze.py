"""Micro-batch sink that merges landed change rows into a versioned bronze table.

Each micro-batch is split into runs and every run is one merge, committed as
the next table version together with its row-change feed, the winners that
changed nothing and the suspect change rows:

* ``split_by="landing_date"``: one run per landing date, in date order (a
  daily job that catches up on several days still merges day by day);
* ``split_by="file"``: one run per landed file, by landing time then name;
* ``split_by=None``: the whole micro-batch is one run.

Retries are idempotent. A commit records the micro-batch id and the run; when
Spark re-delivers a batch after a failure, runs already committed for that
batch id are skipped and the rest are recomputed from the latest committed
version. A run that failed half way left only an uncommitted folder, which no
reader sees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import batch_winners, cdc_events
from tidemark.operators.changes import latest_per_key
from tidemark.operators.checks import invalid_changes
from tidemark.operators.merge import QUARANTINE, SECTION, VERSION
from tidemark.sources.files import FILE_PATH, FILE_TIME
from tidemark.sources.versioned import Commit, VersionedTable, gathered, in_fewer_parts
from tidemark.spec import TableSpec, resolve


def landing_time(batch: DataFrame, spec: TableSpec, tz: str) -> Column:
    """When each row's file landed, as wall-clock time in ``tz``.

    A ``landed_at`` column carried by the rows wins; otherwise the file's
    modification time is used.
    """
    if spec.landed_column in batch.columns:
        return F.col(spec.landed_column).cast("timestamp_ntz")
    wall = F.col(FILE_TIME).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit(tz), wall)


def source_file(batch: DataFrame, spec: TableSpec) -> Column:
    if spec.file_column in batch.columns:
        return F.col(spec.file_column)
    return F.col(FILE_PATH)


def merge_run(
    table: VersionedTable,
    spec: TableSpec,
    changes: DataFrame,
    *,
    insert_overwrites: bool = False,
    batch_id: int | None = None,
    run: str | None = None,
    landed: Column | None = None,
    file: Column | None = None,
) -> Commit:
    """Merge one batch of change rows into the latest version; commit the next one."""
    changes, most = gathered(changes)
    winners = batch_winners(changes, spec)
    events = _events(spec, changes, winners, insert_overwrites, landed, file)
    return table.merge(winners, spec.key, events, most, batch_id=batch_id, run=run)


def merge_runs(
    table: VersionedTable,
    spec: TableSpec,
    changes: DataFrame,
    run_key: Column,
    runs: Sequence[str],
    *,
    insert_overwrites: bool = False,
    batch_id: int | None = None,
    landed: Column | None = None,
    file: Column | None = None,
) -> Iterator[Commit]:
    """``merge_run`` for each of ``runs`` in order, reading the stored rows once for all of them."""
    place = F.array_position(F.array(*map(F.lit, runs)), run_key)
    changes, _ = gathered(changes.withColumn(VERSION, place + table.latest().version).where(place > 0))
    rows = changes.select(*[F.col(resolve(changes, c)).alias(c) for c in spec.columns], VERSION)
    winners = latest_per_key(rows, [VERSION, spec.key], spec.order_by, spec.op_column)
    events = _events(spec, changes, winners, insert_overwrites, landed, file)
    yield from table.merge_successive(winners, spec.key, events, [{"batch_id": batch_id, "run": run} for run in runs])


def _events(
    spec: TableSpec, changes: DataFrame, winners: DataFrame, insert_overwrites: bool, landed: Column | None, file: Column | None
) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """What a merge stores, given the rows to merge into: its events and the suspect change rows."""
    suspect = invalid_changes(changes, spec.key, spec.op_column).select(
        *spec.columns,
        F.col("reason").alias("_change_type"),
        (file if file is not None else F.lit(None).cast("string")).alias("_source_file"),
        (landed if landed is not None else F.lit(None).cast("timestamp_ntz")).alias("_landed_at"),
        F.lit(QUARANTINE).alias(SECTION),
        *([F.col(VERSION).alias("_commit_version")] if VERSION in changes.columns else []),
    )

    def events(target: DataFrame, sections: Sequence[str]) -> DataFrame:
        return cdc_events(target, winners, spec, insert_overwrites, sections).unionByName(suspect, allowMissingColumns=True)

    return events


@dataclass
class BronzeSink:
    """``foreachBatch`` callable merging each micro-batch into a bronze table.

    Each run is its own merge, stored as a version, followed by ``after_run``. A run that
    was merged before a failure is not merged again, but ``after_run`` is called for it.
    """

    spec: TableSpec
    table_dir: str
    split_by: str | None = "landing_date"
    insert_overwrites: bool = False
    landing_tz: str = "UTC"
    after_run: Callable[[SparkSession], object] | None = None
    _opened: VersionedTable | None = field(default=None, init=False, repr=False, compare=False)

    def run_key(self, batch: DataFrame) -> Column | None:
        """The run each row belongs to, as text (landing date or file name)."""
        if self.split_by is None:
            return None
        if self.split_by == "landing_date":
            day = F.date_format(F.to_date(landing_time(batch, self.spec, self.landing_tz)), "yyyy-MM-dd")
            return F.coalesce(day, F.lit("unknown"))
        if self.split_by == "file":
            return F.coalesce(source_file(batch, self.spec), F.lit(""))
        raise ValueError(f"unknown split_by {self.split_by!r}")

    def runs(self, batch: DataFrame) -> list[str | None]:
        """Run keys of a micro-batch in the order they apply.

        Only the distinct run keys reach the Spark driver (landing dates or file
        names), never rows. Files apply in order of landing time, then name.
        """
        key = self.run_key(batch)
        if key is None:
            return [None]
        landed = landing_time(batch, self.spec, self.landing_tz)
        keyed = batch.select(key.alias("r"), landed.alias("t")).groupBy("r").agg(F.min("t").alias("t"))
        if self.split_by == "landing_date":
            keyed = keyed.orderBy("r")
        else:
            keyed = keyed.orderBy(F.col("t").asc_nulls_last(), "r")
        return [row["r"] for row in keyed.collect()]

    def table(self, spark) -> VersionedTable:
        return VersionedTable(spark, self.table_dir, self.spec.schema)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if self._opened is None or self._opened.spark.sparkContext is not spark.sparkContext:
            self._opened = self.table(spark)
        table = self._opened
        head = table.latest()
        batch = (batch_df if self.split_by is None else in_fewer_parts(batch_df)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            landed = landing_time(batch, self.spec, self.landing_tz)
            file = source_file(batch, self.spec)
            runs = self.runs(batch)
            # A retried batch finds its own commits among the newest ones.
            done = {
                c.run
                for c in table.recent(len(runs))
                if c.incarnation == head.incarnation and c.batch_id == batch_id and c.operation == "merge"
            }
            key = self.run_key(batch)
            options = {"insert_overwrites": self.insert_overwrites, "batch_id": batch_id, "landed": landed, "file": file}
            for _ in done.intersection(runs):
                self._follow(spark)
            left = [run for run in runs if run not in done]
            while left:
                now = left[: max(1, table.merges_before_whole())]
                left = left[len(now) :]
                if len(now) > 1:
                    for _ in merge_runs(table, self.spec, batch, key, now, **options):
                        self._follow(spark)
                else:
                    merge_run(table, self.spec, batch if key is None else batch.where(key == F.lit(now[0])), run=now[0], **options)
                    self._follow(spark)
        finally:
            batch.unpersist()

    def _follow(self, spark: SparkSession) -> None:
        if self.after_run is not None:
            self.after_run(spark)
