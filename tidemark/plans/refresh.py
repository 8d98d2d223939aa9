"""The scheduled refresh from raw landed files to silver, for all entities.

For each entity the bronze job runs (snapshot load when bronze is missing,
then every newly landed change file merged by landing date), and the silver
job runs only once that bronze job has succeeded. Entities are independent,
so their chains run concurrently on the same Spark application; a failed
bronze job leaves its silver job undone, does not stop the others, and is raised
in the end.

Layout under ``landing_root``: ``<entity>/snapshot/...`` holds the snapshot
export (CSV, header, ``;``) and ``<entity>/changes/...`` the change files
(CSV, ``,``, no header), in any sub-folders. A file's modification time is
when it landed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.plans.bronze import BronzeJob
from tidemark.plans.silver import SilverJob
from tidemark.spec import MODEL_OF, TABLES, TableSpec

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


@dataclass
class EntityRefresh:
    spec: TableSpec
    landing_root: str
    root: str
    landing_tz: str = "UTC"

    def bronze_job(self) -> BronzeJob:
        base = f"{self.landing_root.rstrip('/')}/{self.spec.name}"
        return BronzeJob(
            spec=self.spec,
            table_dir=f"{self.root}/bronze/{self.spec.name}",
            changes_path=f"{base}/changes",
            snapshot=f"{base}/snapshot",
            change_format="csv",
            change_options={"recursiveFileLookup": "true"},
            snapshot_format="csv",
            snapshot_options={"recursiveFileLookup": "true"},
            checkpoint_root=f"{self.root}/checkpoints/bronze/{self.spec.name}",
            landing_tz=self.landing_tz,
        )

    def silver_job(self) -> SilverJob:
        model = MODEL_OF[self.spec.name]
        return SilverJob(
            model=model,
            bronze_dir=f"{self.root}/bronze/{self.spec.name}",
            silver_dir=f"{self.root}/silver/{model.name}",
            checkpoint_root=f"{self.root}/checkpoints/silver/{model.name}",
        )

    def run(self, spark: SparkSession) -> list[tuple]:
        """Run the bronze job, then the silver job; an error in the first leaves the second undone."""
        bronze = self.bronze_job().run(spark)
        silver = self.silver_job().run(spark)
        model = MODEL_OF[self.spec.name]
        return [
            (self.spec.name, layer, name, table.latest().version, table.path)
            for layer, name, table in (("bronze", self.spec.name, bronze), ("silver", model.name, silver))
        ]


def raw_to_silver(
    spark: SparkSession,
    landing_root: str,
    root: str,
    entities: tuple[str, ...] = ("clientes", "transacoes", "transacao_produto"),
    landing_tz: str = "UTC",
) -> DataFrame:
    """Refresh bronze then silver for each entity; one row per table with its new version.

    If any job fails, the other entities still finish, and then all errors are raised
    together. What succeeded is stored, so the next refresh carries on from there.
    """
    chains = [EntityRefresh(TABLES[e], landing_root, root, landing_tz) for e in entities]
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        running = [pool.submit(chain.run, spark) for chain in chains]
    errors = [error for error in (chain.exception() for chain in running) if error]
    if errors:
        raise ExceptionGroup("the refresh failed", errors)
    return spark.createDataFrame([row for chain in running for row in chain.result()], RESULT_SCHEMA)
