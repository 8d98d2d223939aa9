"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Scores are exact inner products of whole-numbered vectors, worked out by the method of
Four Russians. For every eight dimensions of an anchor, a table holds the sums of all 256
subsets of its components. A candidate's components are kept as bit planes, so each eight
bits of a plane are an index into such a table, and a score is the looked-up sums of all
planes, shifted and added.

Anchors are a stated share of the rows and are scored against all rows, in blocks of
anchors by slices of candidates. A task sends on only the few best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.fs import fresh_dir

#: Vectors longer than this take no part, as their scores might not fit into 64 bits.
LONGEST = 2.0**31


def to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing components are 0, surplus ones are dropped."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), dimensions), np.int64)
    fits = place < dimensions
    matrix[row[fits], place[fits]] = vectors.flatten().to_numpy(zero_copy_only=False)[fits]
    return matrix


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and every byte: the sum of each anchor's components whose bit is set."""
    groups = anchors.reshape(len(anchors), anchors.shape[1] // 8, 8).transpose(1, 2, 0)
    tables = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + groups[:, bit, None]
    return tables


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """The candidates' bits as bytes of eight dimensions: one plane per bit, the sign's first."""
    bits = int(np.abs(candidates).max(initial=0)).bit_length() + 1
    planes = [np.packbits(candidates >> bit & 1, axis=1, bitorder="little") for bit in range(bits - 1, -1, -1)]
    return np.array(planes, np.uint8)


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of every candidate (rows) with every anchor (columns)."""
    total = np.zeros((planes.shape[1], tables.shape[2]), tables.dtype)
    found = np.empty_like(total)
    for i, plane in enumerate(planes):
        total <<= 1
        for table, index in zip(tables, plane.T, strict=True):
            np.take(table, index, axis=0, out=found, mode="clip")
            # The sign plane counts negative.
            (np.subtract if i == 0 else np.add)(total, found, out=total)
    return total


def first_of_each(group: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` rows of each group: highest score first, then smallest id."""
    order = np.lexsort((row, -score, group))
    starts = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1])) if len(order) else order
    sizes = np.diff(np.append(starts, len(order)))
    return order[np.arange(len(order)) - np.repeat(starts, sizes) < count]


class Search:
    """The best rows for a block of anchors among the rows of one task.

    Every anchor has one question or more, each with a range of scores: question ``q``
    belongs to anchor ``q % len(ids)``. Rows that share the anchor's id never answer it.
    """

    def __init__(self, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, count: int):
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        vectors = anchors["vector"].combine_chunks()
        widest = int(vectors.value_lengths().to_numpy().max(initial=0))
        self.vectors = to_matrix(vectors, -(-widest // 8) * 8)
        self.low, self.high, self.same_label, self.count = low, high, same_label, count

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[type, np.ndarray] = {}
        floor, best = self.low, [np.empty(0, np.int64)] * 3
        for batch in batches:
            for start in range(0, len(batch), 512):
                ids, labels, vectors = batch.slice(start, 512).columns
                ids = ids.to_numpy()
                candidates = to_matrix(vectors, self.vectors.shape[1])
                # Sums may overflow on the way; only the score itself has to fit.
                kind = np.int32 if longest(candidates) * longest(self.vectors) < 2**31 - 1 else np.int64
                if kind not in tables:
                    tables[kind] = subset_sums(self.vectors.astype(kind))
                found = scores(tables[kind], bit_planes(candidates))
                fits = ((labels.to_numpy()[:, None] == self.labels) == self.same_label) & (ids[:, None] != self.ids)
                answers = [best]
                for first in range(0, len(floor), max(1, len(self.ids))):
                    asked = slice(first, first + len(self.ids))
                    row, anchor = np.nonzero(fits & (found >= floor[asked]) & (found <= self.high[asked]))
                    answers.append([first + anchor, found[row, anchor].astype(np.int64), ids[row]])
                best = [np.concatenate(column) for column in zip(*answers, strict=True)]
                chosen = first_of_each(*best, self.count)
                best = [column[chosen] for column in best]
                # A question with enough answers takes no lower scores any more.
                last = np.full(len(floor), np.iinfo(np.int64).max)
                np.minimum.at(last, best[0], best[1])
                full = np.bincount(best[0], minlength=len(floor)) == self.count
                floor = np.where(full, last, self.low)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best)), ["question", "score", "id"])


def longest(vectors: np.ndarray) -> float:
    """Length of the longest vector."""
    return float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1)).max(initial=0))


def best_rows(rows: DataFrame, search: Search) -> DataFrame:
    """The first rows for each question among all ``rows``: ``question``, ``score``, ``id`` and ``rank``."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    found = rows.mapInArrow(lambda batches: shared.value(batches), "question long, score long, id long")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.count)


def whole_vectors(df: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers, of the rows that can be compared."""
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    square = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), scaled.alias("scaled"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable).where(square < LONGEST**2)
    return rows.select("id", "label", F.transform("scaled", lambda x: F.floor(x)).alias("vector"))


def mine_hard_negatives(
    df: DataFrame,
    anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    block: int = 4096,
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest positives.

    ``anchor`` is a condition on ``id``. Components are multiplied by ``scale`` and rounded
    down; scores are inner products of these. An anchor's positives are the ``positives``
    rows of its label that score highest. A positive's hard negatives are the first
    ``negatives`` rows of other labels whose score is within ``share`` per cent of the
    positive's. Higher scores come first, of equal ones the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label, vector or one of its components is NULL, if a
    component is NaN or infinite, or if the scaled vector is longer than 2^31. A row never
    answers an anchor of its own id, so of repeated rows only other ids are partners;
    rows repeated under one id may be listed as often. Shorter vectors end in zeros.

    ``block`` anchors at a time are sent to all tasks; each block's result is stored
    under the checkpoint folder, so a lost executor costs no finished block.
    """
    spark = df.sparkSession
    rows = whole_vectors(df, id_column, vector_column, label_column, scale)
    rows = rows.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    anchors = rows.where(anchor)
    blocks = max(1, -(-anchors.count() // block))
    folder = fresh_dir(spark, "hard-negatives")
    for number in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        count = len(some)
        everything = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        near = best_rows(rows, Search(some, *(np.full(count, x) for x in everything), True, positives)).toArrow()
        # Question p * count + a asks for the negatives of anchor a and its positive p.
        asked = (near["rank"].to_numpy() - 1) * count + near["question"].to_numpy()
        score = near["score"].to_numpy()
        low, high = np.full((2, positives * count), everything[1])
        high -= 1
        low[asked], high[asked] = -(-share[0] * score // 100), share[1] * score // 100
        pairs = pa.table({
            "question": asked, "anchor_id": some["id"].to_numpy()[asked % max(count, 1)],
            "positive_id": near["id"].to_numpy(), "positive_score": score,
        })
        found = best_rows(rows, Search(some, low, high, False, negatives))
        found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
            F.broadcast(spark.createDataFrame(pairs)), "question"
        ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{folder}/{number}")
    return spark.read.parquet(*(f"{folder}/{number}" for number in range(blocks)))
