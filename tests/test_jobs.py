"""The streaming bronze and silver jobs on a small hand-built export."""

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from tidemark.operators import apply_cdc
from tidemark.plans.bronze import BronzeJob, overwrite_table
from tidemark.sources import versioned
from tidemark.sources.versioned import VersionedTable
from tidemark.spec import Model, SqlModel, TableSpec
from tidemark.streaming.bronze import BronzeSink, merge_run

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("o", T.IntegerType()),
        T.StructField("OP", T.StringType()),
    ]
)
SPEC = TableSpec(name="t", schema=SCHEMA, key="k", order_by="o")
MODEL = Model(name="s", source=SPEC, key="sk", columns=(("k", "sk"), ("v", "sv"), ("o", "so")))
CHANGE_SCHEMA = SPEC.change_schema()

SNAPSHOT = [("a", 1, 0, None), ("b", 1, 0, None), ("c", 1, 0, None), ("c", 1, 0, None), (None, 1, 0, None), ("e", 1, 5, None)]


def day(d, h=6):
    return dt.datetime(2024, 7, d, h, 0, 0)


# Change rows invented for the test: three landing dates, repeated keys, an
# insert on an existing key, a delete then re-insert across dates, a NULL key,
# a lower-case operation and a late, older update.
CHANGES = [
    ("a", 2, 1, "U", "f1", day(1)), ("b", 2, 1, "D", "f1", day(1)), ("d", 2, 1, "I", "f1", day(1)),
    ("c", 2, 1, "I", "f1", day(1)), (None, 2, 1, "U", "f1", day(1)), ("x", 2, 1, "u", "f1", day(1)),
    ("a", 3, 2, "U", "f2", day(1, 12)), ("b", 3, 2, "I", "f2", day(2)), ("d", 3, 2, "D", "f2", day(2)),
    ("c", 3, 2, "U", "f2", day(2)), (None, 3, 2, "I", "f2", day(2)), ("e", 3, 1, "U", "f3", day(3)),
    ("d", 4, 3, "I", "f3", day(3)), ("a", 4, 1, "D", "f3", day(3)), ("a", 5, 1, "U", "f3", day(3)),
]


@pytest.fixture()
def export(spark, tmp_path):
    path = tmp_path / "export"
    spark.createDataFrame(CHANGES, CHANGE_SCHEMA).coalesce(1).write.parquet(str(path / "t_cdc"))
    return path


def job(spark, tmp_path, export, split_by="landing_date", name="lake"):
    return BronzeJob(
        spec=SPEC,
        table_dir=str(tmp_path / name / "bronze"),
        changes_path=str(export / "t_cdc"),
        snapshot=lambda: spark.createDataFrame(SNAPSHOT, SCHEMA),
        change_format="parquet",
        checkpoint_root=str(tmp_path / name / "checkpoints"),
        split_by=split_by,
    )


def brute_force(spark, groups):
    table = spark.createDataFrame(SNAPSHOT, SCHEMA)
    for rows in groups:
        table = apply_cdc(table, spark.createDataFrame([r[:4] for r in rows], SCHEMA), SPEC)
        table = spark.createDataFrame(table.collect(), SCHEMA)
    return table.collect()


def bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_per_file_runs(spark, tmp_path, export):
    bronze = job(spark, tmp_path, export, split_by="file").run(spark)
    by_file = {}
    for r in CHANGES:
        by_file.setdefault(r[4], []).append(r)
    expected = brute_force(spark, [by_file[f] for f in ("f1", "f2", "f3")])
    assert bag(bronze.rows().collect()) == bag(expected)


def test_retried_batch_is_applied_once(spark, tmp_path, export):
    j = job(spark, tmp_path, export)
    j.run(spark)
    table = VersionedTable(spark, j.table_dir, SCHEMA)
    before = [c.version for c in table.commits()]
    batch = spark.read.parquet(j.changes_path)
    # The same micro-batch delivered again (as after a failure before the
    # checkpoint commit) changes nothing.
    BronzeSink(SPEC, j.table_dir)(batch, table.commits()[-1].batch_id)
    assert [c.version for c in table.commits()] == before


SQL_MODEL = SqlModel(
    name="q",
    source=SPEC,
    key="id",
    sql="SELECT k AS id, CAST(v AS BIGINT) * 10 AS tens, CASE WHEN O > 1 THEN '{late}' ELSE 'early' END AS phase FROM T WHERE v <> 3;",
)


def test_a_new_session_continues_from_the_stored_state(spark, tmp_path, export):
    first = job(spark, tmp_path, export).run(spark)
    again = job(spark.newSession(), tmp_path, export)
    again.snapshot = None  # A second load would fail.
    assert again.run(spark.newSession()).latest() == first.latest()


def test_merges_store_what_they_change(spark, tmp_path, export, monkeypatch):
    monkeypatch.setattr(versioned, "WHOLE_EVERY", 1)
    bronze = job(spark, tmp_path, export).run(spark)
    folder = tmp_path / "lake" / "bronze"
    assert [len(list(folder.glob(f"v{v:06d}-*/_section=rows"))) for v in range(4)] == [1, 0, 1, 0]
    for v in range(4):
        days = [[r for r in CHANGES if r[5].day == d] for d in range(1, v + 1)]
        assert bag(bronze.rows(v).collect()) == bag(brute_force(spark, days))


def test_many_small_files_are_gathered_before_the_merges(spark, tmp_path, export):
    bronze_job = job(spark, tmp_path, export)
    bronze = bronze_job.run(spark)
    # Changes made up for the test, without a valid operation, so each one is stored as suspect.
    rows = [(f"s{i}", 1, 1, "?", f"f{i}", day(4)) for i in range(40)]
    BronzeSink(SPEC, bronze_job.table_dir)(spark.createDataFrame(rows, CHANGE_SCHEMA).repartition(40), 99)
    assert bronze.quarantine(after=3).count() == 40
    assert len(list((tmp_path / "lake" / "bronze").glob("v000004-*/_section=quarantine/*.parquet"))) < 8


def test_a_small_batch_is_merged_in_few_tasks(spark, tmp_path, export):
    bronze = job(spark, tmp_path, export).run(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "60")
    # Changes made up for the test.
    changes = session.createDataFrame([(f"n{i}", 1, 1, "I") for i in range(20)], SCHEMA)
    sc = spark.sparkContext
    sc.setJobGroup("small-batch", "")
    try:
        merge_run(VersionedTable(session, bronze.path, SCHEMA), SPEC, changes)
        tracker = sc.statusTracker()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("small-batch") for s in tracker.getJobInfo(j).stageIds]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert max(s.numTasks for s in stages if s) < 60


@pytest.mark.parametrize("insert_overwrites", [False, True])
def test_a_batch_of_many_days_is_merged_in_one_pass(spark, tmp_path, monkeypatch, insert_overwrites):
    # Rows made up for the test: few keys, repeated stored rows, NULL keys and unknown operations.
    rng = random.Random(5)
    keys = [None, *"abcdefghijkl"]
    rows = spark.createDataFrame([(rng.choice(keys[:9]), i // 2, 0, None) for i in range(16)], SCHEMA)
    found = [(rng.choice(keys), i, rng.randrange(9), rng.choice("IUDIUDx"), "f", day(1 + i % 6)) for i in range(70)]
    changes = spark.createDataFrame(found, CHANGE_SCHEMA).coalesce(1)
    sc, stored, jobs = spark.sparkContext, [], []
    for name in ("together", "alone"):
        folder = str(tmp_path / name)
        overwrite_table(spark, rows, folder, SCHEMA)
        if name == "alone":
            monkeypatch.setattr(VersionedTable, "merges_before_whole", lambda table: 1)
        sc.setJobGroup(f"{name}-{insert_overwrites}", "")
        BronzeSink(SPEC, folder, insert_overwrites=insert_overwrites)(changes, 0)
        jobs.append(len(sc.statusTracker().getJobIdsForGroup(f"{name}-{insert_overwrites}")))
        sc.setLocalProperty("spark.jobGroup.id", None)
        table = VersionedTable(spark, folder, SCHEMA)
        parts = [table.changes().drop("_commit_timestamp"), table.ignored(), table.quarantine(), table.rows(3), table.rows()]
        stored.append([bag(part.collect()) for part in parts])
    assert stored[0] == stored[1]
    assert table.versions() == list(range(7))
    assert jobs[0] < jobs[1] / 2
