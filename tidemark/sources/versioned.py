"""Versioned tables on plain Parquet.

A table folder holds one sub-folder per version, a commit record for each, and the
change feed in a folder of its own::

    <table>/v000003-<id>/_section=rows/part-*.parquet   the whole table at version 3, in some versions
    <table>/v000003-<id>/_section=ignored/...           winners that changed nothing
    <table>/v000003-<id>/_section=quarantine/...        suspect change rows of the batch
    <table>/feed/v000003-<id>/part-*.parquet            what version 3 changed
    <table>/_commits/00000000000000000003.json          commit record of version 3

Loads store the whole table. A merge stores the rows that it changed, which replace those
under their keys whenever the table is read; every ``WHOLE_EVERY``-th merge stores the whole
table again, so that a reader never puts together more than that many merges. A merge
therefore costs what its batch costs, not what the table does, and every version can be read.

Each version is written by one Spark job into a new folder, then made visible by
creating its commit record atomically (write to a hidden name, rename). Only then do
its changes move into ``feed``, which other jobs follow with Spark's file stream
source. A failed or retried write therefore shows neither half a version nor a change
that was never made, and nothing is overwritten in place. A table has one writer; what
it left unfinished between the two steps is made up for by the next write or read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ordering import INSERT, UPDATE_POSTIMAGE
from tidemark.operators.merge import CHANGES, IGNORED, QUARANTINE, ROWS, SECTION, VERSION, WRITTEN, sql_name
from tidemark.sources.fs import FileSystem

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("incarnation", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("source_version", T.LongType()),
        T.StructField("source_incarnation", T.StringType()),
        T.StructField("whole_version", T.LongType()),
        T.StructField("key", T.StringType()),
    ]
)

#: So many merges store only their changes before the next one stores the whole table.
WHOLE_EVERY = 32
#: Up to so many keys, a merge sends 8 bytes for each to every task instead of moving the table.
SENT_KEYS = 4_000_000
#: A batch of up to so many rows is merged in one task, which needs no shuffle of its own.
ROWS_IN_ONE_TASK = 100_000


def gathered(batch: DataFrame) -> tuple[DataFrame, int]:
    """``batch``, in one partition if it is small, and its number of rows; it should be persisted, as these are counted."""
    rows = batch.count()
    return (batch.coalesce(1) if rows <= ROWS_IN_ONE_TASK else batch), rows


def in_fewer_parts(batch: DataFrame) -> DataFrame:
    """``batch`` with the partitions of many small files put together, without a shuffle.

    A batch that is read several times then takes few tasks each time. Up to eight partitions
    become one, or more as long as every core has two.
    """
    parts = batch.rdd.getNumPartitions()
    return batch.coalesce(max(1, 2 * batch.sparkSession.sparkContext.defaultParallelism, parts // 8))


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


@dataclass(frozen=True)
class Commit:
    version: int
    path: str
    timestamp: str
    operation: str
    incarnation: str
    batch_id: int | None = None
    run: str | None = None
    source_version: int | None = None
    source_incarnation: str | None = None
    # A merge that stored only its changes: the last version stored whole, and the merge key.
    whole_version: int | None = None
    key: str | None = None

    @property
    def commit_time(self) -> datetime:
        return datetime.fromisoformat(self.timestamp)

    @property
    def last_whole(self) -> int:
        return self.version if self.whole_version is None else self.whole_version

    @staticmethod
    def from_json(text: str) -> "Commit":
        d = json.loads(text)
        return Commit(**{f.name: d.get(f.name) for f in COMMIT_SCHEMA.fields})

    def to_json(self) -> str:
        return json.dumps({f.name: getattr(self, f.name) for f in COMMIT_SCHEMA.fields})


class VersionedTable:
    """A table of ``schema`` rows stored as committed Parquet versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fs = FileSystem(spark)
        self._versions: list[int] = []
        self._records: dict[int, Commit] = {}

    # -- commit log -------------------------------------------------------------
    @property
    def commits_dir(self) -> str:
        return f"{self.path}/_commits"

    @property
    def feed_dir(self) -> str:
        return f"{self.path}/feed"

    def versions(self) -> list[int]:
        """Committed version numbers, ascending. They only grow, so the folder is listed once."""
        if not self._versions:
            names = self.fs.list_names(self.commits_dir)
            self._versions = sorted(int(n[: -len(".json")]) for n in names if n.endswith(".json") and not n.startswith("."))
        while self._versions and self.fs.exists(f"{self.commits_dir}/{self._versions[-1] + 1:020d}.json"):
            self._versions.append(self._versions[-1] + 1)
        return list(self._versions)

    def commit(self, version: int) -> Commit:
        if version not in self._records:
            path = f"{self.commits_dir}/{version:020d}.json"
            if not self.fs.exists(path):
                raise KeyError(f"{self.path} has no committed version {version}")
            self._records[version] = Commit.from_json(self.fs.read_text(path))
        return self._records[version]

    def commits(self, after: int | None = None, upto: int | None = None) -> list[Commit]:
        """Commit records of versions in ``(after, upto]``; only these are read."""
        return [self.commit(v) for v in self.versions() if (after is None or v > after) and (upto is None or v <= upto)]

    def recent(self, n: int) -> list[Commit]:
        """The last ``n`` commit records."""
        return [self.commit(v) for v in self.versions()[-n:]] if n > 0 else []

    def latest(self) -> Commit | None:
        found = self.recent(1)
        return found[0] if found else None

    def history(self, after: int | None = None, upto: int | None = None) -> list[Commit]:
        """As ``commits``, without versions of a table that was since loaded anew."""
        head = self.latest()
        return [c for c in self.commits(after, upto) if c.incarnation == head.incarnation]

    def first_of_incarnation(self) -> Commit | None:
        """The load that the table's versions go back to."""
        found = self.history()
        return found[0] if found else None

    def exists(self) -> bool:
        return bool(self.versions())

    # -- layout -----------------------------------------------------------------
    @property
    def file_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField("_change_type", T.StringType()),
                T.StructField("_commit_version", T.LongType()),
                T.StructField("_commit_timestamp", T.TimestampType()),
                T.StructField("_source_file", T.StringType()),
                T.StructField("_landed_at", T.TimestampNTZType()),
            ]
        )

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    # -- writing ----------------------------------------------------------------
    def write_version(
        self,
        events: DataFrame,
        version: int,
        operation: str,
        incarnation: str,
        *,
        batch_id: int | None = None,
        run: str | None = None,
        source_version: int | None = None,
        source_incarnation: str | None = None,
        whole_version: int | None = None,
        key: str | None = None,
    ) -> Commit:
        """Write ``events`` (merge output with ``_section``) as ``version`` and commit it.

        Feed, ignored and quarantine rows carry the version and the commit
        time (kept when ``events`` already holds them); table rows do not.
        Quarantine rows may also carry ``_source_file`` and ``_landed_at``.
        """
        now = datetime.now(timezone.utc)
        folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
        out = self._to_store(events, version, now)
        out.write.mode("errorifexists").partitionBy(SECTION).parquet(f"{self.path}/{folder}")
        return self.commit_folder(
            folder,
            version,
            operation,
            incarnation,
            timestamp=now,
            batch_id=batch_id,
            run=run,
            source_version=source_version,
            source_incarnation=source_incarnation,
            whole_version=whole_version,
            key=key,
        )

    def _to_store(self, events: DataFrame, version: int, now: datetime) -> DataFrame:
        """Events in the table's file schema, with their section."""
        columns = events.columns

        def given(name: str, dtype: str, default: str = "NULL") -> str:
            return f"CAST({f'coalesce({name}, {default})' if name in columns else default} AS {dtype})"

        def value(text: str, dtype: str) -> str:
            # A plain number or time would be part of the code that Spark compiles, for every version anew.
            return f"CAST(concat(left({SECTION}, 0), '{text}') AS {dtype})"

        return events.selectExpr(
            *map(sql_name, self.columns),
            "_change_type",
            f"CASE WHEN {SECTION} <> '{ROWS}' THEN {given('_commit_version', 'BIGINT', value(str(version), 'BIGINT'))} END AS _commit_version",
            f"CASE WHEN {SECTION} <> '{ROWS}' THEN {given('_commit_timestamp', 'TIMESTAMP', value(now.isoformat(), 'TIMESTAMP'))} END AS _commit_timestamp",
            f"{given('_source_file', 'STRING')} AS _source_file",
            f"{given('_landed_at', 'TIMESTAMP_NTZ')} AS _landed_at",
            SECTION,
        )

    def merge(
        self,
        winners: DataFrame,
        key: str,
        events: Callable[[DataFrame, Sequence[str]], DataFrame],
        most: int | None = None,
        **meta,
    ) -> Commit:
        """Merge ``winners``, one row per ``key``, into the latest version and commit the next one.

        ``events`` gets the rows to merge into and the sections to store and returns the
        merge's events. Only the stored rows under the winners' keys are handed to it, unless
        it is time to store the whole table again. ``most`` tells how many winners there can
        be, if that is known: few are worked out twice rather than counted and persisted.
        """
        head = self.latest()
        if head is None:
            raise RuntimeError(f"{self.path} has no committed version to merge into")
        whole = self.merges_before_whole() == 0
        if whole or most is None or most > ROWS_IN_ONE_TASK:
            winners = winners.persist()
        try:
            if whole:
                out = events(self.rows(head.version), (ROWS, CHANGES, IGNORED))
            else:
                keys = winners.select(F.xxhash64(key).alias("__hash"))
                out = events(self._stored_under(keys, head, key, most), (CHANGES, IGNORED))
                meta |= {"whole_version": head.last_whole, "key": key}
            return self.write_version(out, head.version + 1, "merge", head.incarnation, **meta)
        finally:
            winners.unpersist()

    def merges_before_whole(self) -> int:
        """How many merges may store only their changes before one stores the whole table."""
        head = self.latest()
        return max(0, WHOLE_EVERY - (head.version - head.last_whole))

    def _stored_under(self, keys: DataFrame, head: Commit, key: str, most: int | None = None) -> DataFrame:
        """What is stored under the keys whose hashes are given, and perhaps a few others."""
        if (most is not None and most <= SENT_KEYS) or keys.count() <= SENT_KEYS:
            keys = F.broadcast(keys)
        stored = self._stored(head).where(F.col(key).isNotNull())
        return stored.join(keys, F.xxhash64(key) == F.col("__hash"), "left_semi")

    def merge_successive(
        self,
        winners: DataFrame,
        key: str,
        events: Callable[[DataFrame, Sequence[str]], DataFrame],
        metas: Sequence[dict],
    ) -> Iterator[Commit]:
        """Merge several batches one after the other; each becomes a version with its own changes.

        ``winners`` hold the version that they make as ``VERSION``, with one row per version
        and ``key``. The stored rows are read once and all changes are written by one Spark
        job. Versions are then committed in order, each when the caller asks for it. There may be
        no more of them than ``merges_before_whole``.
        """
        head, now = self.latest(), datetime.now(timezone.utc)
        written = f"merges-{uuid.uuid4().hex[:12]}"
        winners = winners.persist()
        try:
            keys = winners.select(F.xxhash64(key).alias("__hash")).distinct().persist()
            out = self._to_store(events(self._stored_under(keys, head, key), (CHANGES, IGNORED)), head.version, now)
            out.withColumn(VERSION, F.col("_commit_version")).write.partitionBy(VERSION, SECTION).parquet(f"{self.path}/{written}")
            keys.unpersist()
        finally:
            winners.unpersist()
        for version, meta in enumerate(metas, head.version + 1):
            folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
            if self.fs.exists(f"{self.path}/{written}/{VERSION}={version}"):
                self.fs.rename(f"{self.path}/{written}/{VERSION}={version}", f"{self.path}/{folder}")
            yield self.commit_folder(
                folder, version, "merge", head.incarnation, timestamp=now, whole_version=head.last_whole, key=key, **meta
            )

    def commit_folder(
        self,
        folder: str,
        version: int,
        operation: str,
        incarnation: str,
        *,
        timestamp: datetime | None = None,
        batch_id: int | None = None,
        run: str | None = None,
        source_version: int | None = None,
        source_incarnation: str | None = None,
        whole_version: int | None = None,
        key: str | None = None,
    ) -> Commit:
        """Make a written folder (relative to the table) visible as ``version``.

        The folder must hold ``_section=...`` sub-folders in the table's file
        schema. Raises ``CommitConflict`` if the version is already committed.
        """
        record = Commit(
            version=version,
            path=folder,
            timestamp=(timestamp or datetime.now(timezone.utc)).isoformat(),
            operation=operation,
            incarnation=incarnation,
            batch_id=batch_id,
            run=run,
            source_version=source_version,
            source_incarnation=source_incarnation,
            whole_version=whole_version,
            key=key,
        )
        head = self.latest()
        if head is not None and head.version >= version:
            raise CommitConflict(f"version {version} of {self.path} is already committed")
        if head is None:
            self.fs.mkdirs(self.commits_dir)
            self.fs.mkdirs(self.feed_dir)
        else:
            self.publish_changes(head)
        if not self.fs.write_once(f"{self.commits_dir}/{version:020d}.json", record.to_json()):
            raise CommitConflict(f"version {version} of {self.path} was committed by another writer")
        self.publish_changes(record)
        return record

    def publish_changes(self, commit: Commit) -> None:
        """Move a committed version's changes into the feed, unless that is done."""
        written = f"{self.path}/{commit.path}/{SECTION}={CHANGES}"
        if self.fs.exists(written):
            self.fs.rename(written, f"{self.feed_dir}/{commit.path.replace('/', '-')}")

    def write_rows(self, rows: DataFrame, version: int, operation: str, incarnation: str, **meta) -> Commit:
        """Write a whole table image (no feed rows) as ``version``."""
        events = rows.select(
            *[F.col(c) for c in self.columns],
            F.lit(None).cast("string").alias("_change_type"),
            F.lit(ROWS).alias(SECTION),
        )
        return self.write_version(events, version, operation, incarnation, **meta)

    # -- reading ----------------------------------------------------------------
    def _section(self, commits: list[Commit], section: str) -> DataFrame:
        """Rows of one section of the given versions."""
        paths = []
        for c in commits:
            path = f"{self.feed_dir}/{c.path.replace('/', '-')}" if section == CHANGES else f"{self.path}/{c.path}/{SECTION}={section}"
            if self.fs.exists(path):
                paths.append(path)
        if not paths:
            return self.spark.createDataFrame([], self.file_schema)
        return self.spark.read.schema(self.file_schema).parquet(*paths)

    def rows(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest committed)."""
        c = self.latest() if version is None else self.commit(version)
        if c is None:
            raise KeyError(f"{self.path} has no committed version")
        if c.whole_version is None:
            return self._section([c], ROWS).select(*self.columns)
        # A row goes with the next merge that changes its key; rows without a key match none.
        stored, key = self._stored(c), F.xxhash64(c.key)
        later = F.col(VERSION) > c.whole_version
        changed = stored.where(later).select(key.alias("__hash")).distinct()
        untouched = None
        if changed.count() <= SENT_KEYS:
            # Only rows under keys that were changed, and perhaps a few others, need to move.
            whole, same = stored.where(~later), key == F.col("__hash")
            untouched = whole.join(F.broadcast(changed), same, "left_anti").select(*self.columns)
            stored = whole.join(F.broadcast(changed), same, "left_semi").unionAll(stored.where(later))
        last = stored.where(F.col(VERSION) > c.whole_version).groupBy(F.col(c.key).alias("__key")).agg(F.max(VERSION).alias("__last"))
        replaced = (F.col(c.key) == F.col("__key")) & (F.col(VERSION) < F.col("__last"))
        rows = stored.where(WRITTEN).join(last, replaced, "left_anti").select(*self.columns)
        return rows if untouched is None else untouched.unionAll(rows)

    def _stored(self, c: Commit) -> DataFrame:
        """What the table at commit ``c`` is put together from: the last rows stored whole and all changes since."""
        first = c.version if c.whole_version is None else c.whole_version
        columns = [sql_name(name) for name in self.columns]
        whole = self._section([self.commit(first)], ROWS).selectExpr(*columns, f"CAST({first} AS BIGINT) AS {VERSION}", f"true AS {WRITTEN}")
        self.publish_changes(c)
        merges = ",".join(f"v{v:06d}" for v in range(first + 1, c.version + 1))
        found = f"{self.feed_dir}/{{{merges}}}-*"
        if not merges or not self.fs.matches(found):
            return whole
        merged = self.spark.read.schema(self.file_schema).parquet(found)
        written = f"_change_type IN ('{INSERT}', '{UPDATE_POSTIMAGE}')"
        return whole.unionAll(merged.selectExpr(*columns, f"_commit_version AS {VERSION}", f"{written} AS {WRITTEN}"))

    def changes(self, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Row-change feed of committed versions in ``(after, upto]``."""
        picked = self.history(after, upto)
        if picked:
            self.publish_changes(picked[-1])
        return self._section(picked, CHANGES).select(
            *self.columns, "_change_type", "_commit_version", "_commit_timestamp"
        )

    def ignored(self, after: int | None = None) -> DataFrame:
        """Winners that changed nothing: their columns, ``reason`` and ``version``."""
        return self._section(self.history(after), IGNORED).select(
            *self.columns,
            F.col("_change_type").alias("reason"),
            F.col("_commit_version").alias("version"),
        )

    def quarantine(self, after: int | None = None) -> DataFrame:
        """Change rows set aside as suspect, with file, landing time, reason and version."""
        return self._section(self.history(after), QUARANTINE).select(
            *self.columns,
            F.col("_source_file"),
            F.col("_landed_at"),
            F.col("_change_type").alias("reason"),
            F.col("_commit_version").alias("version"),
        )

    def follow_changes(self, after: int = -1) -> DataFrame:
        """A stream of the rows that versions above ``after`` changed, as they are committed.

        It holds the same columns as ``changes`` and never shows rows of a failed write.
        Each reader keeps its place in its own streaming checkpoint.
        """
        head = self.latest()
        if head is None:
            raise KeyError(f"{self.path} has no committed version")
        self.publish_changes(head)
        stream = self.spark.readStream.schema(self.file_schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
        return stream.parquet(self.feed_dir).where(F.col("_commit_version") > after).select(
            *self.columns, "_change_type", "_commit_version", "_commit_timestamp"
        )

    def commit_log(self) -> DataFrame:
        """Commit records as a DataFrame (one row per version), read by Spark."""
        if not self.versions():
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_dir)
