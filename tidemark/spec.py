"""Table and model declarations.

A ``TableSpec`` describes a bronze table: its declared schema (snapshot, change
files and the stored table share it), its key, the column that orders changes
to one key within a batch, and the column holding the operation code.

A ``Model`` describes a silver table as a projection of one bronze table:
source columns renamed to silver names, the operation column dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ordering import INSERT, UPDATE_POSTIMAGE


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableSpec:
    """A bronze table: declared schema, merge key, order column, operation column."""

    name: str
    schema: T.StructType
    key: str
    order_by: str
    op_column: str = "OP"
    # Columns a change source may carry next to the row image: the file a row
    # came from and the time that file landed.
    file_column: str = "file_name"
    landed_column: str = "landed_at"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def change_schema(self, with_provenance: bool = True) -> T.StructType:
        """Schema of change rows: the row image, plus file name and landing time."""
        if not with_provenance:
            return self.schema
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField(self.file_column, T.StringType(), True),
                T.StructField(self.landed_column, T.TimestampNTZType(), True),
            ]
        )


def resolve(df: DataFrame, name: str) -> str:
    """Return ``df``'s own spelling of column ``name``, matched ignoring case."""
    for c in df.columns:
        if c == name:
            return c
    lowered = name.lower()
    matches = [c for c in df.columns if c.lower() == lowered]
    if len(matches) != 1:
        raise ValueError(f"column {name!r} not found (or ambiguous) in {df.columns}")
    return matches[0]


@dataclass(frozen=True)
class Model:
    """A silver table defined as a renaming projection of a bronze table.

    ``columns`` lists ``(source column, silver column)`` pairs in output order.
    Source names are resolved ignoring case, so a model may spell a source
    column differently from the bronze schema.
    ``prepare`` is an optional row-wise transform applied before the
    projection (a filter or a lookup join); it must not aggregate, because the
    same model is applied to change rows as well as to the whole table.
    """

    name: str
    source: TableSpec
    key: str
    columns: tuple[tuple[str, str], ...]
    prepare: object = field(default=None, compare=False)

    @property
    def source_key(self) -> str:
        for src, dst in self.columns:
            if dst == self.key:
                return src
        raise ValueError(f"model {self.name} does not project its key {self.key}")

    @property
    def output_columns(self) -> list[str]:
        return [dst for _, dst in self.columns]

    def projection(self, df: DataFrame) -> list[Column]:
        return [F.col(resolve(df, src)).alias(dst) for src, dst in self.columns]

    def apply(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Run the model over ``df``; ``keep`` names extra columns passed through."""
        if self.prepare is not None:
            df = self.prepare(df)
        return df.select(*self.projection(df), *[F.col(c) for c in keep])

    def schema(self, spark: SparkSession) -> T.StructType:
        """The silver table's schema: the silver names with the bronze types."""
        return nullable(self.apply(spark.createDataFrame([], self.source.schema)).schema)


def nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


@dataclass(frozen=True)
class SqlModel:
    """A silver table defined by SQL text over one bronze table.

    ``sql`` selects from ``source`` by its name and may cast, compute, filter and look
    up values, row by row; it must not aggregate, because it also runs on change rows.
    ``key`` is the column of its result that holds the bronze key. The silver table
    takes its schema from the result.
    """

    name: str
    source: TableSpec
    key: str
    sql: str

    @property
    def source_key(self) -> str:
        return self.source.key

    def apply(self, df: DataFrame) -> DataFrame:
        """The model's result with ``df`` as the bronze table."""
        text = self.sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return df.sparkSession.sql(f"WITH `{self.source.name}` AS (SELECT * FROM {{rows}})\n SELECT * FROM (\n{text}\n)", rows=df)

    def schema(self, spark: SparkSession) -> T.StructType:
        return nullable(self.apply(spark.createDataFrame([], self.source.schema)).schema)

    def refresh(self, silver: DataFrame, changes: DataFrame) -> DataFrame:
        """``silver`` after one bronze version, whose change feed is ``changes``.

        The model runs over the changed rows before and after the merge. Silver loses every
        row under their keys and gains the model's rows of what bronze now holds, so a row
        that an update takes out of the model's filter goes too. A merge changes all rows of
        a key at once, hence repeated rows stay repeated; rows without a key are only added.
        """
        changed = self.apply(changes.select(*self.source.columns)).select(self.key).distinct()
        held = changes.where(F.col("_change_type").isin(INSERT, UPDATE_POSTIMAGE)).select(*self.source.columns)
        return silver.join(changed, self.key, "left_anti").select(*silver.columns).unionAll(self.apply(held))


S, I, TS = T.StringType(), T.IntegerType(), T.TimestampNTZType()

CLIENTES = TableSpec(
    name="clientes",
    schema=_schema(
        ("IdCliente", S),
        ("FlEmail", I),
        ("FlTwitch", I),
        ("FlYouTube", I),
        ("FlBlueSky", I),
        ("FlInstagram", I),
        ("QtdePontos", I),
        ("DtCriacao", TS),
        ("DtAtualizacao", TS),
        ("OP", S),
    ),
    key="IdCliente",
    order_by="DtAtualizacao",
)

TRANSACOES = TableSpec(
    name="transacoes",
    schema=_schema(
        ("IdTransacao", S),
        ("IdCliente", S),
        ("DtCriacao", TS),
        ("QtdePontos", I),
        ("DescSistemaOrigem", S),
        ("OP", S),
    ),
    key="IdTransacao",
    order_by="DtCriacao",
)

TRANSACAO_PRODUTO = TableSpec(
    name="transacao_produto",
    schema=_schema(
        ("IdTransacaoProduto", S),
        ("IdTransacao", S),
        ("IdProduto", I),
        ("QtdeProduto", I),
        ("VlProduto", I),
        ("OP", S),
    ),
    key="IdTransacaoProduto",
    # The source orders product-line changes by their points value.
    order_by="VlProduto",
)

# Silver models: (bronze column, silver column), spelled as the source models
# spell them (FlYoutube and Flinstagram resolve to FlYouTube and FlInstagram).
CUSTOMERS = Model(
    name="customers",
    source=CLIENTES,
    key="IdCustomer",
    columns=(
        ("IdCliente", "IdCustomer"),
        ("FlEmail", "HasEmail"),
        ("FlTwitch", "UsesTwitch"),
        ("FlYoutube", "UsesYoutube"),
        ("FlBlueSky", "UsesBlueSky"),
        ("Flinstagram", "HasInstagram"),
        ("QtdePontos", "AmountPoints"),
        ("DtCriacao", "DateCreate"),
        ("DtAtualizacao", "DateUpdate"),
    ),
)

TRANSACTIONS = Model(
    name="transactions",
    source=TRANSACOES,
    key="IdTransaction",
    columns=(
        ("IdTransacao", "IdTransaction"),
        ("IdCliente", "IdCustomer"),
        ("DtCriacao", "DateCreate"),
        ("QtdePontos", "AmountPoints"),
        ("DescSistemaOrigem", "SystemOccurredTransaction"),
    ),
)

PRODUCT_TRANSACTION = Model(
    name="product_transaction",
    source=TRANSACAO_PRODUTO,
    key="IdProductTransaction",
    columns=(
        ("IdTransacaoProduto", "IdProductTransaction"),
        ("IdTransacao", "IdTransaction"),
        ("IdProduto", "IdProduct"),
        ("QtdeProduto", "AmountProduct"),
        ("VlProduto", "ValueProduct"),
    ),
)

TABLES = {t.name: t for t in (CLIENTES, TRANSACOES, TRANSACAO_PRODUTO)}
MODELS = {m.name: m for m in (CUSTOMERS, TRANSACTIONS, PRODUCT_TRANSACTION)}
MODEL_OF = {m.source.name: m for m in MODELS.values()}

FEED_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")


def feed_schema(spec: TableSpec) -> T.StructType:
    """Schema of a bronze table's change feed: its columns plus change metadata."""
    return T.StructType(
        list(spec.schema.fields)
        + [
            T.StructField("_change_type", T.StringType(), True),
            T.StructField("_commit_version", T.LongType(), True),
            T.StructField("_commit_timestamp", T.TimestampType(), True),
        ]
    )
