"""Edge cases of the bronze merge and the silver feed merge on hand-built rows."""

from pyspark.sql import types as T

from tidemark.operators import apply_cdc, apply_change_feed, emit_changes, latest_per_key
from tidemark.spec import Model, TableSpec

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("o", T.IntegerType()),
        T.StructField("OP", T.StringType()),
    ]
)
SPEC = TableSpec(name="t", schema=SCHEMA, key="k", order_by="o")

TARGET = [
    ("a", 1, 0, None), ("b", 1, 0, None), ("c", 1, 0, None), ("g", 1, 0, None),
    ("h", 1, 0, None), ("j", 1, 0, None), ("k", 1, 0, None), ("l", 1, 0, None),
    (None, 1, 0, None), ("n", 1, 0, None), ("n", 1, 0, None), ("o", 1, 9, None),
    ("p", 1, 0, None), ("q", 1, 0, None),
]
CHANGES = [
    ("a", 2, 1, "U"), ("b", 2, 1, "D"), ("c", 2, 1, "I"), ("d", 2, 1, "I"),
    ("e", 2, 1, "U"), ("f", 2, 1, "D"), ("g", 2, 1, "U"), ("g", 3, 2, "U"),
    ("h", 2, 1, "D"), ("h", 3, 2, "I"), ("i", 2, 1, "I"), ("i", 3, 2, "D"),
    ("j", 2, 1, "U"), ("j", 3, 2, "X"), ("k", 2, 1, "u"), ("l", 2, None, "U"),
    ("l", 3, 1, "U"), (None, 2, 1, "U"), (None, 3, 2, "U"), ("n", 2, 1, "U"),
    ("o", 2, 1, "U"), ("q", 2, 1, "U"), ("q", 3, 1, "D"),
]


def kv(rows):
    return sorted(((r["k"], r["v"]) for r in rows), key=repr)


def test_bronze_merge_cases(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    changes = spark.createDataFrame(CHANGES, SCHEMA)
    got = kv(apply_cdc(target, changes, SPEC).collect())
    expected = [
        ("a", 2), ("c", 1), ("d", 2), ("e", 2), ("g", 3), ("h", 1), ("j", 1), ("k", 1),
        ("l", 3), (None, 1), (None, 3), ("n", 2), ("n", 2), ("o", 2), ("p", 1),
    ]
    assert got == sorted(expected, key=repr)


def test_bronze_feed_cases(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    changes = spark.createDataFrame(CHANGES, SCHEMA)
    got = sorted(((r["k"], r["v"], r["_change_type"]) for r in emit_changes(target, changes, SPEC).collect()), key=repr)
    expected = [
        ("a", 1, "update_preimage"), ("a", 2, "update_postimage"),
        ("b", 1, "delete"),
        ("d", 2, "insert"), ("e", 2, "insert"),
        ("g", 1, "update_preimage"), ("g", 3, "update_postimage"),
        ("l", 1, "update_preimage"), ("l", 3, "update_postimage"),
        (None, 3, "insert"),
        ("n", 1, "update_preimage"), ("n", 1, "update_preimage"),
        ("n", 2, "update_postimage"), ("n", 2, "update_postimage"),
        ("o", 1, "update_preimage"), ("o", 2, "update_postimage"),
        ("q", 1, "delete"),
    ]
    assert got == sorted(expected, key=repr)


def test_insert_overwrites(spark):
    target = spark.createDataFrame([("c", 1, 0, None), ("h", 1, 0, None)], SCHEMA)
    changes = spark.createDataFrame([("c", 2, 1, "I"), ("h", 2, 1, "D"), ("h", 3, 2, "I")], SCHEMA)
    assert kv(apply_cdc(target, changes, SPEC, insert_overwrites=True).collect()) == [("c", 2), ("h", 3)]


def test_latest_per_key_null_order_and_ties(spark):
    changes = spark.createDataFrame(
        [("x", 1, None, "U"), ("x", 2, 5, "I"), ("x", 3, 5, "D"), ("y", 4, 1, "U"), ("y", 5, 1, "U"), (None, 6, 1, "Q")],
        SCHEMA,
    )
    got = sorted(((r["k"], r["v"], r["OP"]) for r in latest_per_key(changes, "k", "o").collect()), key=repr)
    assert got == sorted([("x", 3, "D"), ("y", 5, "U"), (None, 6, "Q")], key=repr)


FEED_SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("o", T.IntegerType()),
        T.StructField("OP", T.StringType()),
        T.StructField("_change_type", T.StringType()),
        T.StructField("_commit_version", T.LongType()),
    ]
)
MODEL = Model(name="s", source=SPEC, key="sk", columns=(("k", "sk"), ("v", "sv")))


def test_silver_feed_cases(spark):
    silver = spark.createDataFrame([("a", 1), ("b", 1), ("d", 1), ("e", 1)], "sk string, sv int")
    feed = spark.createDataFrame(
        [
            ("a", 1, 0, None, "update_preimage", 1), ("a", 2, 0, None, "update_postimage", 1),
            ("b", 1, 0, None, "delete", 1),
            ("c", 2, 0, None, "insert", 1),
            ("d", 2, 0, None, "insert", 1),
            ("e", 1, 0, None, "delete", 1), ("e", 2, 0, None, "insert", 2),
            ("f", 1, 0, None, "insert", 1), ("f", 1, 0, None, "update_preimage", 2),
            ("f", 2, 0, None, "update_postimage", 2),
            ("g", 1, 0, None, "insert", 1), ("g", 1, 0, None, "delete", 2),
        ],
        FEED_SCHEMA,
    )

    def result(io):
        rows = apply_change_feed(silver, feed, MODEL, insert_overwrites=io).collect()
        return sorted((r["sk"], r["sv"]) for r in rows)

    assert result(False) == [("a", 2), ("c", 2), ("d", 1), ("e", 1), ("f", 2)]
    assert result(True) == [("a", 2), ("c", 2), ("d", 2), ("e", 2), ("f", 2)]
