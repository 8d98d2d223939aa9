"""The versioned table layout: commits make versions visible, and only once."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import CHANGES, ROWS, SECTION
from tidemark.sources.versioned import CommitConflict, VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])


def events(spark, rows, section, change=None):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("_change_type", F.lit(change).cast("string"))
    return df.withColumn(SECTION, F.lit(section))


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_appear_only_when_committed(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert t.latest() is None and not t.exists()
    t.write_rows(spark.createDataFrame([("a", 1)], SCHEMA), 0, "load", "inc")
    # A folder written without a commit record (a failed attempt) is invisible.
    (tmp_path / "t" / "v000001-orphan" / f"{SECTION}={ROWS}").mkdir(parents=True)
    assert [c.version for c in t.commits()] == [0]
    assert bag(t.rows()) == [("a", 1)]


def test_a_version_commits_once(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    t.write_rows(spark.createDataFrame([("a", 1)], SCHEMA), 0, "load", "inc")
    with pytest.raises(CommitConflict):
        t.write_rows(spark.createDataFrame([("b", 2)], SCHEMA), 0, "load", "inc")
    assert bag(t.rows()) == [("a", 1)]


def write(table, version, rows, changes):
    rows = events(table.spark, rows, ROWS)
    return table.write_version(rows.unionByName(events(table.spark, changes, CHANGES, "insert")), version, "merge", "inc")


def read_stream(stream, folder):
    query = stream.writeStream.format("parquet").option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    found = stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")
    return sorted((r.k, r._commit_version) for r in found.collect())


def test_changes_are_streamed_once_committed(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    t.write_rows(spark.createDataFrame([("a", 1)], SCHEMA), 0, "load", "inc")
    write(t, 1, [("a", 1), ("b", 1)], [("b", 1)])
    write(t, 2, [("a", 1), ("b", 1), ("c", 1), ("c", 1)], [("c", 1), ("c", 1)])
    # A write that failed before its commit record.
    events(spark, [("x", 1)], CHANGES, "insert").write.partitionBy(SECTION).parquet(f"{t.path}/v000003-failed")
    assert read_stream(t.follow_changes(1), tmp_path / "reader") == [("c", 2), ("c", 2)]
    # Stopped between the commit record and the move into the feed.
    feed = next(p for p in (tmp_path / "t" / "feed").iterdir() if p.name.startswith("v000002"))
    feed.rename(tmp_path / "t" / feed.name / f"{SECTION}={CHANGES}")
    assert t.changes(after=1).count() == 2
    write(t, 3, [("a", 1)], [("d", 1)])
    assert read_stream(t.follow_changes(1), tmp_path / "reader") == [("c", 2), ("c", 2), ("d", 3)]


def test_a_reload_hides_the_old_history(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    t.write_rows(spark.createDataFrame([("a", 1)], SCHEMA), 0, "load", "inc")
    write(t, 1, [("a", 1), ("b", 1)], [("b", 1)])
    t.write_rows(spark.createDataFrame([("z", 1)], SCHEMA), 2, "load", "other")
    assert t.changes().count() == 0
    assert t.first_of_incarnation().version == 2
