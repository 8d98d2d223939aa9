"""Operators on document texts against brute-force versions, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm.fingerprints import add_fingerprints, compare_with_successor, likeness
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, key string, part long, n long"


def corpus(spark, texts):
    """Documents with extra columns named like the operators' own ones."""
    return spark.createDataFrame([(i, text, "k", 1, 2) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two three", "a " * 200, "b" * 5000]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([30, 80, 300]))] for _ in range(12)]
    for _ in range(110):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words += rng.choice(bases)[:25]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    lowest = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    for options in ({"frequent_from": 3}, {"frequent_from": 3, "lot_shingles": 6000, "hubs": 1}):
        found = {r[0]: (r[1], r[2]) for r in near_duplicates(corpus(spark, texts), **options).collect()}
        assert found == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


def test_repeats_match_a_scan_in_order(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            if run in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(run)
        expected[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep, strict=True) if k))
    found = remove_repeats(corpus(spark, texts), bits=10).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_successor_and_edit(spark, texts):
    found = compare_with_successor(corpus(spark, texts), buckets=5).orderBy("doc_id").collect()
    for i, row in enumerate(found):
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        assert (row.doc_id, row.n_chars, row.edited_text) == (i, len(own), own[: len(own) - half] + following[:half])
        assert 0 <= row.near_edited <= 1
        assert 0 <= row.near_next <= 1


def test_equal_texts_have_equal_fingerprints(spark, texts):
    twice = add_fingerprints(corpus(spark, [*texts, *texts])).orderBy("doc_id").collect()
    prints = [r.fingerprint for r in twice]
    assert prints[: len(texts)] == prints[len(texts) :]
    assert likeness(prints[0], prints[1]) == 1
    assert likeness(prints[0], prints[10]) == 0


def test_shards_grow_without_other_moves(spark):
    keys = spark.createDataFrame([(i % 900 or None,) for i in range(2000)], "key int")
    rows = assign_shards(keys, "key", 7, rows_per_bucket=20).collect()
    grown = {(r.key, r.grown_shard) for r in rows}
    assert grown == {(r.key, r.shard) for r in assign_shards(keys, "key", 8).collect()}
    assert all(r.grown_shard in (r.shard, 7) for r in rows)
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
        assert 200 < len(slots) < 370


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, compare_with_successor])
def test_empty_table(spark, operator):
    assert operator(corpus(spark, []).where("false")).count() == 0


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats])
def test_repeated_rows_and_ids(spark, operator):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (1, "other"), (2, text)], "doc_id long, text string")
    assert operator(rows).count() == 4


def test_a_repeated_row_is_not_its_own_source(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (3, f"new {text}")], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_removed, r.kept_text) for r in remove_repeats(rows).collect())
    assert found == [(1, 0, text), (1, 0, text), (2, 40, ""), (3, 40, "new")]
