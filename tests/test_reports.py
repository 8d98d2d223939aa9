"""Reports across tables against SQL over the same tables, and reports on landed files against a plain parser."""

from __future__ import annotations

import csv
import datetime as dt
import re
from pathlib import Path

import duckdb
import pytest
from tidemark.plans import loyalty
from tidemark.plans.refresh import raw_to_silver
from tidemark.sources.files import change_file_report, read_change_batch
from tidemark.spec import CLIENTES, TABLES, TRANSACAO_PRODUTO, TRANSACOES

SQL_DIR = Path(loyalty.__file__).parent / "sql" / "refreshed"
SPECS = CLIENTES, TRANSACOES, TRANSACAO_PRODUTO


def plain_report(body, spec):
    lines = [next(csv.reader([line])) for line in re.split(r"\r\n|\r|\n", body) if line]
    forms = {"int": r"-?\d+", "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?"}
    usable = lost = 0
    for fields in lines:
        row = dict(zip(spec.columns, fields, strict=False))
        usable += row[spec.key] != "" and row.get("OP") in ("I", "U", "D")
        for field in spec.schema:
            form, text = forms.get(field.dataType.simpleString()), row.get(field.name)
            if form and text and not re.fullmatch(form, text):
                lost += 1
            elif form and text and "-" in text[1:]:
                try:
                    dt.datetime.fromisoformat(text)
                except ValueError:
                    lost += 1
    return len(lines), usable, lost


def test_change_file_report_matches_a_plain_parser(spark, data_root):
    files = spark.read.parquet(str(data_root / "sf0.01" / "landing_files.parquet")).where("kind = 'changes'")
    for spec in TABLES.values():
        some = files.where(files.entity == spec.name).select("file_path", "body")
        # Files made up for the test.
        odd = spark.createDataFrame([("empty", ""), ("spaces", "  \n\n"), ("short", "k\r\nk,9,x"), ("quoted", '"a,""b""",1\n')], "file_path string, body string")
        some = some.unionAll(odd)
        expected = {r.file_path: plain_report(r.body, spec) for r in some.collect()}
        assert {r[0]: tuple(r[1:]) for r in change_file_report(some, spec).collect()} == expected


def test_values_in_other_forms_are_null(spark, tmp_path):
    times = ["2024", "2024-07", "2024-7-1", "2024-07-01 10:00", "2024-07-01 10:00:00+00:00", "2024-02-31"]
    lines = [f"k,c,{time},+1,s,I" for time in times]
    (tmp_path / "changes.csv").write_text("\n".join([*lines, "   ", "", "k,c,2024-07-01T10:00:00.5,-1,s,I"]))
    found = read_change_batch(spark, str(tmp_path), TRANSACOES.schema).select(*TRANSACOES.columns).collect()
    assert [tuple(r) for r in found] == [
        *[("k", "c", None, None, "s", "I")] * len(times),
        ("   ", None, None, None, None, None),
        ("k", "c", dt.datetime(2024, 7, 1, 10, 0, 0, 500000), -1, "s", "I"),
    ]


def test_a_failed_bronze_job_leaves_its_silver_undone_and_is_raised(spark, tmp_path):
    for entity in ("clientes", "transacoes"):
        (tmp_path / "landing" / entity / "changes").mkdir(parents=True)
    (tmp_path / "landing" / "clientes" / "snapshot").mkdir()
    (tmp_path / "landing" / "clientes" / "snapshot" / "1.csv").write_text("id\na;1;0;0;0;0;5;2024-01-01;2024-01-01;\n")
    with pytest.raises(ExceptionGroup) as failed:
        raw_to_silver(spark, str(tmp_path / "landing"), str(tmp_path / "lake"), ("clientes", "transacoes"))
    assert len(failed.value.exceptions) == 1
    assert (tmp_path / "lake" / "silver" / "customers").exists()
    assert not (tmp_path / "lake" / "silver" / "transactions").exists()
