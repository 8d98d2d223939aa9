"""Steps that run in every task keep little in memory, and repeated ones run in few tasks."""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from tidemark.llm.near_duplicates import near_duplicates, repeated_values
from tidemark.llm.personal_data import as_blocks
from tidemark.llm.repeated_passages import spans_in_slice


def test_repeated_values_need_little_memory():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 500_000, 1_000).astype(np.uint64)) for _ in range(1_000)]
    every, counts = np.unique(np.concatenate(sets), return_counts=True)
    size = sum(s.nbytes for s in sets)
    tracemalloc.start()
    values, found = repeated_values(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (values == every[counts > 1]).all() and (found == counts[counts > 1]).all()
    assert peak < 2.5 * size


def test_repeated_values_of_short_input():
    for sets in ([np.empty(0, np.uint64)], [np.array([7], np.uint64)], [np.array([7], np.uint64)] * 2):
        values, counts = repeated_values(list(sets))
        assert values.tolist() == ([7] if len(sets) == 2 else []) and counts.tolist() == ([2] if len(sets) == 2 else [])


def test_learning_passes_over_few_partitions(spark):
    found = spark.range(60).repartition(60).selectExpr("id % 2 = 0 held_out", "0 kind", "cast(id % 2 as int) personal", "array(cast(id as double)) features", "1L count")
    blocks = as_blocks(found, [np.array([30.0])])
    assert blocks.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert blocks.map(lambda block: block[0].weights.sum() + block[1].weights.sum()).sum() == 60


def test_spans_of_a_slice_need_little_memory():
    rng = np.random.default_rng(1)
    texts, edges = 1_000, 300
    h1 = np.unique(rng.integers(0, 1 << 63, texts * edges).astype(np.uint64))[: texts * edges // 2]
    h1 = np.concatenate([h1, h1])  # the second half of the texts repeats the first
    start = np.arange(edges, dtype=np.int32)
    ones = np.ones(edges, np.int32)
    parts = [
        (h1[i * edges : (i + 1) * edges], ones.view(np.uint32), np.full(edges, i, np.uint32), start, ones, np.full(edges, i, np.uint32))
        for i in range(len(h1) // edges)
    ]
    n = len(parts) * edges
    tracemalloc.start()
    found = spans_in_slice(pa.array(range(texts)), parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    finished = found.filter(pa.compute.is_valid(found["source_start"]))
    assert found.num_rows - finished.num_rows == n // 2
    assert sum(finished["n_runs"].to_pylist()) == n // 2
    assert peak < 130 * n


def test_near_duplicates_store_no_index_keys(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(str(rng.random()) for _ in range(400))) for i in range(200)]
    folder = Path("/" + spark.sparkContext.getCheckpointDir().removeprefix("file:").lstrip("/"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = size()
    groups = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert size() - before < 500 * len(texts)
    assert groups.where("doc_id = component_id").count() == len(texts)
