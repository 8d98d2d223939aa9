"""Merges are written by as many tasks as they run in, and old files are read."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path
from urllib.parse import urlparse

from tidemark.plans import loyalty
from tidemark.plans.bronze import BronzeJob, full_load
from tidemark.sources.files import LISTING_TASKS
from tidemark.sources.fs import work_root
from tidemark.sources.versioned import VersionedTable
from tidemark.spec import TRANSACOES
from tidemark.streaming.bronze import merge_run


def change(i, day):
    return f"t{i},c{i},2024-07-{day:02d} 10:00:00,{i},loja,I\n"


def test_every_run_is_stored_and_a_very_old_file_is_read(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "state"))
    changes = tmp_path / "changes"
    changes.mkdir()
    empty = spark.createDataFrame([], TRANSACOES.schema)
    job = BronzeJob(
        spec=TRANSACOES,
        table_dir=str(tmp_path / "bronze"),
        changes_path=str(changes),
        snapshot=lambda: empty,
        change_format="csv",
        checkpoint_root=str(tmp_path / "checkpoints"),
    )
    for day in (1, 2, 3):
        path = changes / f"{day}.csv"
        path.write_text("".join(change(100 * day + i, day) for i in range(50)))
        os.utime(path, (1_720_000_000 + 86_400 * day,) * 2)
    table = job.run(spark)
    assert table.versions() == [0, 1, 2, 3]
    assert [table.rows(v).count() for v in range(4)] == [0, 50, 100, 150]
    late = changes / "late.csv"
    late.write_text(change(999, 4))
    os.utime(late, (86_400 * 365,) * 2)
    assert job.run(spark).rows().count() == 151


def test_every_streamed_file_is_stored(spark, tmp_path):
    # Transactions made up for the test: one new key in each of three files.
    spark.sparkContext.setCheckpointDir(str(tmp_path / "state"))
    at = dt.datetime(2024, 7, 1, 6)
    rows = [(f"t{i}", "c", at, i, "loja", "I", f"file{i}", at + dt.timedelta(days=i)) for i in range(3)]
    spark.createDataFrame([], TRANSACOES.schema).write.parquet(str(tmp_path / "transacoes_full.parquet"))
    spark.createDataFrame(rows, TRANSACOES.change_schema()).coalesce(1).toPandas().to_parquet(tmp_path / "transacoes_cdc.parquet", coerce_timestamps="us")
    assert loyalty.stream_cdc_transacoes(spark, str(tmp_path)).count() == 3
    [bronze] = Path(urlparse(work_root(spark)).path).glob("stream-cdc-transacoes-*/bronze")
    table = VersionedTable(spark, str(bronze), TRANSACOES.schema)
    assert table.versions() == [0, 1, 2, 3]
    assert [table.rows(v).count() for v in range(4)] == [0, 1, 2, 3]


def stored_with_changes(spark, tmp_path):
    """A table of 2,000 rows made up for the test, and then one merge that updates a row."""
    spark.sparkContext.setCheckpointDir(str(tmp_path / "state"))
    at = dt.datetime(2024, 7, 1, 6)
    rows = spark.createDataFrame([(f"t{i}", "c", at, i, "loja", None) for i in range(2000)], TRANSACOES.schema)
    full_load(spark, TRANSACOES, rows, str(tmp_path / "bronze"))
    table = VersionedTable(spark, str(tmp_path / "bronze"), TRANSACOES.schema)
    changes = spark.createDataFrame([("t7", "c", at, -1, "loja", "U"), (None, "c", at, 1, "loja", "U")], TRANSACOES.schema)
    return table, changes.persist()


def test_a_small_batch_is_counted_once(spark, tmp_path, monkeypatch):
    table, changes = stored_with_changes(spark, tmp_path)
    counted = []
    monkeypatch.setattr(type(changes), "count", lambda df: counted.append(df) or type(df).first(df.groupBy().count())[0])
    merge_run(table, TRANSACOES, changes)
    assert len(counted) == 1


def test_reading_a_table_moves_only_rows_under_changed_keys(spark, tmp_path):
    table, changes = stored_with_changes(spark, tmp_path)
    merge_run(table, TRANSACOES, changes)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = table.rows()
        assert sorted(r.QtdePontos for r in rows.collect()) == sorted([-1, 1, *(i for i in range(2000) if i != 7)])
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan.split("BroadcastHashJoin", 1)[1].split("\n")[0]


def test_many_landed_files_are_looked_up_in_few_tasks(spark, tmp_path):
    # Transactions made up for the test: one new key in each of 40 files.
    spark.sparkContext.setCheckpointDir(str(tmp_path / "state"))
    (tmp_path / "changes").mkdir()
    for i in range(40):
        (tmp_path / "changes" / f"{i}.csv").write_text(change(i, 1))
    empty = spark.createDataFrame([], TRANSACOES.schema)
    job = BronzeJob(TRANSACOES, str(tmp_path / "bronze"), str(tmp_path / "changes"), lambda: empty, change_format="csv")
    before, seen = spark.conf.get(LISTING_TASKS), []
    job.run(spark, sink=lambda batch, _: seen.append((int(spark.conf.get(LISTING_TASKS)), batch.count())))
    assert seen == [(4 * spark.sparkContext.defaultParallelism, 40)]
    assert spark.conf.get(LISTING_TASKS) == before
