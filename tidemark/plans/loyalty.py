"""Ready-made jobs for the loyalty-points program over its exported tables.

Every function takes a Spark session and the folder holding the program's
Parquet exports (``<entity>_full``: the snapshot, ``<entity>_cdc``: the change
rows with the file they came from and when it landed, ``clientes_feed``: a
bronze change feed) and returns a DataFrame. Jobs that keep state (bronze and
silver tables, checkpoints) keep it under the session's shared checkpoint
folder.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import (
    apply_cdc,
    apply_change_feed,
    batch_winners,
    drop_preimages,
    key_violations,
    net_changes,
    project_changes,
)
from tidemark.plans import reports
from tidemark.plans.bronze import BronzeJob, full_load, overwrite_table
from tidemark.plans.silver import SilverJob, materialize_model
from tidemark.sources.files import change_file_report as files_report
from tidemark.sources.fs import FileSystem, fresh_dir, work_root
from tidemark.sources.landing import land_files
from tidemark.sources.versioned import VersionedTable
from tidemark.spec import (
    CLIENTES,
    CUSTOMERS,
    MODEL_OF,
    PRODUCT_TRANSACTION,
    TABLES,
    TRANSACAO_PRODUTO,
    TRANSACOES,
    TRANSACTIONS,
    Model,
    SqlModel,
    TableSpec,
)
from tidemark.streaming.bronze import merge_run


# -- inputs --------------------------------------------------------------------
def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snapshot(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return table(spark, data_dir, f"{spec.name}_full").select(*spec.columns)


def changes(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return table(spark, data_dir, f"{spec.name}_cdc")


def feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return table(spark, data_dir, f"{spec.name}_feed")


def _state_dir(spark: SparkSession, data_dir: str, spec: TableSpec, name: str) -> str:
    """Where the jobs over an export keep their tables; another export of the same name has another place."""
    files = [f"{data_dir.rstrip('/')}/{spec.name}_{part}.parquet" for part in ("full", "cdc")]
    seen = "|".join(f"{path}={FileSystem(spark).state(path)}" for path in files)
    return f"{work_root(spark)}/loyalty-{hashlib.sha1(seen.encode()).hexdigest()[:12]}/{name}"


# -- the daily jobs over the exports -------------------------------------------
def daily_bronze_job(spark: SparkSession, data_dir: str, spec: TableSpec, state: str | None = None, **kw) -> BronzeJob:
    """The daily bronze job reading the ``<entity>_cdc`` exports as its change files.

    The stream reads every ``<entity>_cdc*.parquet`` file in ``data_dir``;
    rows carry their landing time, so each landing date is one merge.
    """
    root = state or _state_dir(spark, data_dir, spec, spec.name)
    return BronzeJob(
        spec=spec,
        table_dir=f"{root}/bronze",
        changes_path=data_dir,
        snapshot=lambda: snapshot(spark, data_dir, spec),
        change_format="parquet",
        change_options={"pathGlobFilter": f"{spec.name}_cdc*.parquet"},
        checkpoint_root=f"{root}/checkpoints/bronze",
        **kw,
    )


def daily_silver_job(model: Model | SqlModel, root: str) -> SilverJob:
    """The silver job over the bronze table that the daily bronze job keeps in ``root``."""
    return SilverJob(
        model=model,
        bronze_dir=f"{root}/bronze",
        silver_dir=f"{root}/silver",
        checkpoint_root=f"{root}/checkpoints/silver",
    )


def daily_bronze(spark: SparkSession, data_dir: str, spec: TableSpec, state: str | None = None) -> VersionedTable:
    """Run (or catch up) the daily bronze job of ``spec``; returns its table.

    With ``state``, a folder that stays, a later session carries on where this one ends.
    """
    return daily_bronze_job(spark, data_dir, spec, state).run(spark)


def daily_silver(spark: SparkSession, data_dir: str, model: Model | SqlModel, state: str | None = None) -> VersionedTable:
    """Run the daily bronze job with the silver job after each of its merges; returns the silver table."""
    root = state or _state_dir(spark, data_dir, model.source, f"{model.source.name}-{model.name}")
    silver = daily_silver_job(model, root)
    daily_bronze_job(spark, data_dir, model.source, root, after_run=silver.run).run(spark)
    return silver.run(spark)


def _first_version(t: VersionedTable) -> int:
    return t.first_of_incarnation().version


# -- change reduction ------------------------------------------------------------
def latest_per_key_clientes(spark, data_dir):
    """One winning change per customer key over all change rows as one batch."""
    return batch_winners(changes(spark, data_dir, CLIENTES), CLIENTES)


def latest_per_key_transacoes(spark, data_dir):
    return batch_winners(changes(spark, data_dir, TRANSACOES), TRANSACOES)


def latest_per_key_transacao_produto(spark, data_dir):
    return batch_winners(changes(spark, data_dir, TRANSACAO_PRODUTO), TRANSACAO_PRODUTO)


def drop_preimages_clientes(spark, data_dir):
    """The customer feed without update pre-images."""
    return drop_preimages(feed(spark, data_dir, CLIENTES))


def net_changes_clientes(spark, data_dir):
    """The last effective change per customer key over the whole feed."""
    return net_changes(feed(spark, data_dir, CLIENTES), CLIENTES.key)


def project_changes_customers(spark, data_dir):
    """The customers model over feed rows, change metadata kept."""
    return project_changes(feed(spark, data_dir, CLIENTES), CUSTOMERS)


# -- models ----------------------------------------------------------------------
def silver_customers(spark, data_dir):
    return CUSTOMERS.apply(snapshot(spark, data_dir, CLIENTES))


def silver_transactions(spark, data_dir):
    return TRANSACTIONS.apply(snapshot(spark, data_dir, TRANSACOES))


def silver_product_transaction(spark, data_dir):
    return PRODUCT_TRANSACTION.apply(snapshot(spark, data_dir, TRANSACAO_PRODUTO))


# -- one-batch merges ------------------------------------------------------------
def _apply_all(spark, data_dir, spec, insert_overwrites=False):
    return apply_cdc(snapshot(spark, data_dir, spec), changes(spark, data_dir, spec), spec, insert_overwrites)


def apply_cdc_clientes(spark, data_dir):
    """Customer bronze after merging every change row as one batch."""
    return _apply_all(spark, data_dir, CLIENTES)


def apply_cdc_transacoes(spark, data_dir):
    return _apply_all(spark, data_dir, TRANSACOES)


def apply_cdc_transacao_produto(spark, data_dir):
    return _apply_all(spark, data_dir, TRANSACAO_PRODUTO)


def apply_cdc_clientes_insert_overwrites(spark, data_dir):
    """As ``apply_cdc_clientes``, an insert on an existing key acting as an update."""
    return _apply_all(spark, data_dir, CLIENTES, insert_overwrites=True)


def customer_current_state(spark, data_dir):
    """Every customer's current state in silver form: snapshot plus all changes."""
    return CUSTOMERS.apply(_apply_all(spark, data_dir, CLIENTES))


def _apply_feed(spark, data_dir, insert_overwrites):
    silver = CUSTOMERS.apply(snapshot(spark, data_dir, CLIENTES))
    return apply_change_feed(silver, feed(spark, data_dir, CLIENTES), CUSTOMERS, insert_overwrites)


def apply_change_feed_customers(spark, data_dir):
    """Customer silver after the whole feed as one batch, default clauses."""
    return _apply_feed(spark, data_dir, False)


def apply_change_feed_customers_insert_overwrites(spark, data_dir):
    """Customer silver after the whole feed as one batch, inserts overwriting."""
    return _apply_feed(spark, data_dir, True)


def _emit(spark, data_dir, spec):
    t = VersionedTable(spark, fresh_dir(spark, f"emit-{spec.name}"), spec.schema)
    base = full_load(spark, spec, snapshot(spark, data_dir, spec), t.path)
    merge_run(t, spec, changes(spark, data_dir, spec))
    return t.changes(after=base.version)


def emit_changes_clientes(spark, data_dir):
    """The feed one batch of all customer changes writes next to bronze version 1."""
    return _emit(spark, data_dir, CLIENTES)


def emit_changes_transacoes(spark, data_dir):
    return _emit(spark, data_dir, TRANSACOES)


def emit_changes_transacao_produto(spark, data_dir):
    return _emit(spark, data_dir, TRANSACAO_PRODUTO)


# -- checks ----------------------------------------------------------------------
def snapshot_key_violations_clientes(spark, data_dir):
    return key_violations(snapshot(spark, data_dir, CLIENTES), CLIENTES.key)


def snapshot_key_violations_transacoes(spark, data_dir):
    return key_violations(snapshot(spark, data_dir, TRANSACOES), TRANSACOES.key)


def snapshot_key_violations_transacao_produto(spark, data_dir):
    return key_violations(snapshot(spark, data_dir, TRANSACAO_PRODUTO), TRANSACAO_PRODUTO.key)


def change_file_report(spark, data_dir):
    """Per landed change file: its lines, those that a merge can use, and the values that parsing loses."""
    files = table(spark, data_dir, "landing_files").where("kind = 'changes'").select("file_path", "entity", "landed_at", "body")
    reports_of = [files_report(files.where(F.col("entity") == spec.name), spec) for spec in TABLES.values()]
    return reduce(DataFrame.unionAll, reports_of)


# -- table writes ------------------------------------------------------------------
def _full_load(spark, data_dir, spec):
    path = fresh_dir(spark, f"full-load-{spec.name}")
    full_load(spark, spec, snapshot(spark, data_dir, spec), path)
    return VersionedTable(spark, path, spec.schema).rows()


def full_load_clientes(spark, data_dir):
    return _full_load(spark, data_dir, CLIENTES)


def full_load_transacoes(spark, data_dir):
    return _full_load(spark, data_dir, TRANSACOES)


def full_load_transacao_produto(spark, data_dir):
    return _full_load(spark, data_dir, TRANSACAO_PRODUTO)


def overwrite_table_clientes(spark, data_dir):
    """A customer table holding the change rows, then replaced by the snapshot."""
    path = fresh_dir(spark, "overwrite-clientes")
    overwrite_table(spark, changes(spark, data_dir, CLIENTES).select(*CLIENTES.columns), path, CLIENTES.schema)
    overwrite_table(spark, snapshot(spark, data_dir, CLIENTES), path, CLIENTES.schema)
    return VersionedTable(spark, path, CLIENTES.schema).rows()


def materialize_model_customers(spark, data_dir):
    """Customer silver built from the model over a freshly loaded bronze."""
    root = fresh_dir(spark, "materialize-customers")
    full_load(spark, CLIENTES, snapshot(spark, data_dir, CLIENTES), f"{root}/bronze")
    materialize_model(spark, CUSTOMERS, f"{root}/bronze", f"{root}/silver")
    return VersionedTable(spark, f"{root}/silver", CUSTOMERS.schema(spark)).rows()


# -- daily jobs and their reports ----------------------------------------------------
def ingest_bronze_clientes(spark, data_dir):
    """Final customer bronze of the daily job: snapshot, then one merge per landing date."""
    return daily_bronze(spark, data_dir, CLIENTES).rows()


def ingest_bronze_transacoes(spark, data_dir):
    return daily_bronze(spark, data_dir, TRANSACOES).rows()


def ingest_bronze_transacao_produto(spark, data_dir):
    return daily_bronze(spark, data_dir, TRANSACAO_PRODUTO).rows()


def _bronze_feed(spark, data_dir, spec):
    t = daily_bronze(spark, data_dir, spec)
    return t.changes(after=_first_version(t))


def bronze_change_feed_clientes(spark, data_dir):
    """Every feed row the daily customer bronze merges wrote, versions 1 to n."""
    return _bronze_feed(spark, data_dir, CLIENTES)


def bronze_change_feed_transacoes(spark, data_dir):
    return _bronze_feed(spark, data_dir, TRANSACOES)


def bronze_change_feed_transacao_produto(spark, data_dir):
    return _bronze_feed(spark, data_dir, TRANSACAO_PRODUTO)


def merge_metrics_clientes(spark, data_dir):
    return reports.merge_metrics(daily_bronze(spark, data_dir, CLIENTES))


def merge_metrics_transacoes(spark, data_dir):
    return reports.merge_metrics(daily_bronze(spark, data_dir, TRANSACOES))


def merge_metrics_transacao_produto(spark, data_dir):
    return reports.merge_metrics(daily_bronze(spark, data_dir, TRANSACAO_PRODUTO))


def ignored_changes_clientes(spark, data_dir):
    """Daily merge winners that changed nothing, with the reason."""
    return reports.ignored_changes(daily_bronze(spark, data_dir, CLIENTES))


def late_changes_clientes(spark, data_dir):
    """Customer rows that a late, older update overwrote during the daily merges."""
    return reports.late_changes(daily_bronze(spark, data_dir, CLIENTES), CLIENTES.key, CLIENTES.order_by)


def replay_change_feed_clientes(spark, data_dir):
    """Customer bronze rebuilt from the snapshot and the daily job's feed alone."""
    t = daily_bronze(spark, data_dir, CLIENTES)
    return reports.replay_change_feed(snapshot(spark, data_dir, CLIENTES), t.changes(after=_first_version(t)))


def _stale(spark, data_dir, spec):
    t = daily_bronze(spark, data_dir, spec)
    return reports.stale_silver(MODEL_OF[spec.name], snapshot(spark, data_dir, spec), t, _first_version(t))


def stale_silver_customers(spark, data_dir):
    return _stale(spark, data_dir, CLIENTES)


def stale_silver_transactions(spark, data_dir):
    return _stale(spark, data_dir, TRANSACOES)


def stale_silver_product_transaction(spark, data_dir):
    return _stale(spark, data_dir, TRANSACAO_PRODUTO)


def ingest_silver_customers(spark, data_dir):
    """Final customer silver of the daily silver job following the daily bronze job."""
    return daily_silver(spark, data_dir, CUSTOMERS).rows()


def ingest_silver_transactions(spark, data_dir):
    return daily_silver(spark, data_dir, TRANSACTIONS).rows()


def ingest_silver_product_transaction(spark, data_dir):
    return daily_silver(spark, data_dir, PRODUCT_TRANSACTION).rows()


def rerun_bronze_clientes_no_new_files(spark, data_dir):
    """Run the daily customer bronze job again with no new file: nothing changes."""
    t = daily_bronze(spark, data_dir, CLIENTES)
    before = t.latest().version
    daily_bronze(spark, data_dir, CLIENTES)
    after = t.latest().version
    if after != before:
        raise RuntimeError(f"a rerun with no new files committed versions {before + 1}..{after}")
    return t.rows()


def rebuild_bronze_and_silver_clientes(spark, data_dir):
    """Customer bronze lost and rebuilt: snapshot plus every change file as one batch.

    Bronze and silver first exist (built by the job with each micro-batch as
    one merge); then bronze is lost, i.e. the job points at an empty table
    folder while its checkpoint folder survives. The new table incarnation
    gets a fresh checkpoint, so all change files replay as one batch, and the
    silver job, seeing a bronze it was not built from, rebuilds from the model.
    """
    root = fresh_dir(spark, "rebuild-clientes")
    first = daily_bronze_job(spark, data_dir, CLIENTES, state=root, split_by=None)
    first.run(spark)
    daily_silver_job(CUSTOMERS, root).run(spark)
    lost = daily_bronze_job(spark, data_dir, CLIENTES, state=root, split_by=None)
    lost.table_dir = f"{root}/bronze-rebuilt"
    rebuilt = lost.run(spark)
    silver_job = daily_silver_job(CUSTOMERS, root)
    silver_job.bronze_dir = lost.table_dir
    silver = silver_job.run(spark)
    head, source = silver.latest(), rebuilt.latest()
    if head.source_incarnation != source.incarnation:
        raise RuntimeError("silver was not rebuilt from the rebuilt bronze")
    return rebuilt.rows()


def _quarantine(spark, data_dir, spec):
    """Change rows set aside by the daily merges, in their own columns, with ``reason`` and ``version``."""
    stored = daily_bronze(spark, data_dir, spec).quarantine()
    return stored.withColumnsRenamed({"_source_file": spec.file_column, "_landed_at": spec.landed_column})


def invalid_change_rows_clientes(spark, data_dir):
    """Suspect customer changes, as the daily merges stored them: no key, or an operation other than I, U and D."""
    return _quarantine(spark, data_dir, CLIENTES).drop("version")


def invalid_change_rows_transacoes(spark, data_dir):
    return _quarantine(spark, data_dir, TRANSACOES).drop("version")


def invalid_change_rows_transacao_produto(spark, data_dir):
    return _quarantine(spark, data_dir, TRANSACAO_PRODUTO).drop("version")


def quarantine_by_landing_date_clientes(spark, data_dir):
    """The suspect customer changes with the bronze version and landing date they were set aside in."""
    dates = reports.run_dates(daily_bronze(spark, data_dir, CLIENTES))
    stored = _quarantine(spark, data_dir, CLIENTES)
    return stored.join(F.broadcast(dates), "version").select(*[c for c in stored.columns if c != "version"], "version", "run_date")


#: A silver model as a user writes it: a cast, a date and two computed columns.
CUSTOMER_BALANCES = SqlModel(
    name="customer_balances",
    source=CLIENTES,
    key="IdCustomer",
    sql="""
        SELECT
          IdCliente AS IdCustomer,
          CAST(QtdePontos AS BIGINT) AS AmountPoints,
          CAST(DtCriacao AS DATE) AS DateSignUp,
          FlTwitch = 1 OR FlYoutube = 1 AS WatchesVideo,
          CASE WHEN QtdePontos >= 1000 THEN 'high' ELSE 'low' END AS Balance
        FROM clientes
    """,
)


def ingest_silver_sql_model(spark, data_dir):
    """Final silver of a model written in SQL, kept current after every daily customer merge."""
    return daily_silver(spark, data_dir, CUSTOMER_BALANCES).rows()


def customer_history(spark, data_dir):
    """Every row that customer bronze ever held, with the landing dates it came and went on."""
    return reports.row_history(daily_bronze(spark, data_dir, CLIENTES), CLIENTES.key)


def orphan_rows_after_refresh(spark, data_dir):
    """Transactions without their customer and product lines without their transaction, after the daily jobs."""
    customers, transactions, lines = (daily_bronze(spark, data_dir, spec).rows() for spec in (CLIENTES, TRANSACOES, TRANSACAO_PRODUTO))
    return reports.orphans(transactions, TRANSACOES, customers, CLIENTES.key).unionAll(
        reports.orphans(lines, TRANSACAO_PRODUTO, transactions, TRANSACOES.key)
    )


def customer_points_summary(spark, data_dir):
    """Points and activity of every customer after the daily jobs."""
    return reports.points_summary(*(daily_bronze(spark, data_dir, spec).rows() for spec in (CLIENTES, TRANSACOES, TRANSACAO_PRODUTO)))


def stream_cdc(spark, data_dir, spec):
    """Bronze from the snapshot, then each change file merged as a micro-batch of its own."""
    root = fresh_dir(spark, f"stream-cdc-{spec.name}")
    land_files(changes(spark, data_dir, spec), f"{root}/landing", spec.file_column, spec.landed_column)
    job = daily_bronze_job(spark, data_dir, spec, state=root, split_by=None)
    job.changes_path = f"{root}/landing"
    job.change_options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}
    return job.run(spark).rows()


def stream_cdc_clientes(spark, data_dir):
    return stream_cdc(spark, data_dir, CLIENTES)


def stream_cdc_transacoes(spark, data_dir):
    return stream_cdc(spark, data_dir, TRANSACOES)


def stream_cdc_transacao_produto(spark, data_dir):
    return stream_cdc(spark, data_dir, TRANSACAO_PRODUTO)


