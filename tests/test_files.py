"""CSV readers on small made-up files: declared schema, positional binding, NULLs."""

import datetime as dt

from pyspark.sql import types as T

from tidemark.sources.files import read_change_batch, read_snapshot

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
    ]
)
TS = dt.datetime(2025, 1, 2, 3, 4, 5)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_reader(spark, tmp_path):
    folder = tmp_path / "snap"
    folder.mkdir()
    (folder / "part-1.csv").write_text(
        "zz;yy;xx\n"
        "a;1;2025-01-02 03:04:05.678;\n"
        "b;1.5;2025-01-02T03:04:05;\n"
        "c;;bad;\n"
        "d;3;2025-01-02 03:04:05+00:00;\n"
        "e;4;2025-01-02;\n"
        '"f;""q""";5;2025-01-02 03:04:05;U;extra\n'
        "\n"
        "g\n"
    )
    got = rows(read_snapshot(spark, str(folder), SCHEMA))
    assert got == sorted(
        [
            ("a", 1, TS.replace(microsecond=678000), None),
            ("b", None, TS, None),
            ("c", None, None, None),
            ("d", 3, None, None),
            ("e", 4, dt.datetime(2025, 1, 2), None),
            ('f;"q"', 5, TS, "U"),
            ("g", None, None, None),
        ],
        key=repr,
    )


def test_change_reader_defaults(spark, tmp_path):
    folder = tmp_path / "changes"
    folder.mkdir()
    (folder / "c-1.csv").write_text("a,1,2025-01-02 03:04:05,U\nk,n,ts,op\na;1;2025-01-02 03:04:05;U\n")
    got = rows(read_change_batch(spark, str(folder), SCHEMA).select("k", "n", "ts", "op"))
    assert got == sorted(
        [("a", 1, TS, "U"), ("k", None, None, "op"), ("a;1;2025-01-02 03:04:05;U", None, None, None)], key=repr
    )
