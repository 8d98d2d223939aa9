"""The bronze merge agrees with DuckDB's own MERGE INTO on random small inputs."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tidemark.operators import apply_cdc, latest_per_key
from tidemark.spec import TableSpec

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("o", T.IntegerType()),
        T.StructField("OP", T.StringType()),
    ]
)
SPEC = TableSpec(name="t", schema=SCHEMA, key="k", order_by="o")

keys = st.sampled_from(["a", "b", "c", "A", " a", None])
ops = st.sampled_from(["I", "U", "D", "d", "X", "", None])
small = st.one_of(st.none(), st.integers(0, 3))
targets = st.lists(st.tuples(keys, st.integers(0, 3), small, st.sampled_from([None, "I"])), max_size=8)
batches = st.lists(st.tuples(keys, st.integers(0, 9), small, ops), max_size=10)


def duckdb_merge(target, winners, insert_overwrites):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR, v INTEGER, o INTEGER, OP VARCHAR)")
    con.execute("CREATE TABLE s (k VARCHAR, v INTEGER, o INTEGER, OP VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", target)
    if winners:
        con.executemany("INSERT INTO s VALUES (?, ?, ?, ?)", winners)
    upd = "('U', 'I')" if insert_overwrites else "('U')"
    con.execute(
        "MERGE INTO t USING s ON t.k = s.k "
        "WHEN MATCHED AND s.OP = 'D' THEN DELETE "
        f"WHEN MATCHED AND s.OP IN {upd} THEN UPDATE SET v = s.v, o = s.o, OP = s.OP "
        "WHEN NOT MATCHED AND s.OP IN ('I', 'U') THEN INSERT VALUES (s.k, s.v, s.o, s.OP)"
    )
    return sorted(con.execute("SELECT * FROM t").fetchall(), key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=targets, batch=batches, insert_overwrites=st.booleans())
def test_merge_matches_duckdb(spark, target, batch, insert_overwrites):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    winners = [tuple(r) for r in latest_per_key(b, "k", "o").collect()]
    got = sorted((tuple(r) for r in apply_cdc(t, b, SPEC, insert_overwrites).collect()), key=repr)
    assert got == duckdb_merge(target, winners, insert_overwrites)
