"""Revisit records and dialogue perspectives, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from tidemark.llm.perspectives import rotate_perspectives
from tidemark.llm.revisits import canonical_url, resolve_revisits


def at(day, hour=0):
    return datetime(2024, 1, day, hour)


def test_revisits_find_the_latest_earlier_response(spark):
    rows = [
        ("r1", "http://www.A.org/x/", at(1), "response", {"etag": "1", "server": "s", "date": "d1"}, "old"),
        ("r2", "https://a.org/x#top", at(3), "response", {"etag": "2", "server": "s"}, "new"),
        ("v1", "a.org/x?utm_source=f", at(2), "revisit", {"etag": "1", "date": "d2", "server": "t"}, None),
        ("v2", "http://a.org/x", at(3, 5), "revisit", None, None),
        ("v3", "http://a.org/x", at(5), "revisit", {"etag": "1"}, None),
        ("v4", "http://a.org/x", at(1), "revisit", {"etag": "1"}, None),
        ("v5", None, at(9), "revisit", {}, None),
    ]
    schema = "record_id string, url string, captured_at timestamp, kind string, headers map<string,string>, payload string"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.outcome, r.response_id, r.payload) for k, r in found.items()} == {
        "v1": ("resolved", "r1", "old"),
        "v2": ("resolved", "r2", "new"),
        "v3": ("changed", None, None),
        "v4": ("missing", None, None),
        "v5": ("missing", None, None),
    }
    assert found["v1"].headers == {"etag": "1", "date": "d2", "server": "s"}


def test_canonical_url_sorts_the_query(spark):
    row = spark.createDataFrame([("HTTP://WWW.B.net:80/P?b=2&utm_x=1&a=1",)], "url string").select(canonical_url("url")).first()
    assert row[0] == "b.net/P?a=1&b=2"


def test_every_speaker_is_the_assistant_once(spark):
    rows = [(1, 1, "bo", "hi"), (1, 0, "system", "be kind"), (1, 2, "al", "yo <|end|>"), (1, 3, None, None), (None, None, "al", "x")]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    by = {(r.conv_id, r.perspective): r for r in found}
    assert set(by) == {(1, "al"), (1, "bo"), (1, "unknown"), (None, "al")}
    row = by[1, "al"]
    assert row.rendered == (
        "<|system|>be kind<|end|><|user name=bo|>hi<|end|><|assistant|>yo < |end|><|end|><|user name=unknown|><|end|>"
    )
    assert [row.rendered[m.start : m.end] for m in row.masks] == ["yo < |end|><|end|>"]
    parts = rotate_perspectives(spark.createDataFrame(rows[:3], "conv_id int, turn int, role string, text string"), turns_per_part=2)
    assert sorted((r.perspective, r.part, r.n_turns) for r in parts.collect()) == [("al", 0, 2), ("al", 1, 1), ("bo", 0, 2), ("bo", 1, 1)]
