"""Removal of passages that already occur earlier in the corpus.

Every run of ``words`` consecutive words is an edge of a De Bruijn graph,
from its first ``words - 1`` words to its last. An edge met more than once is
repeated text. Where the repeats of neighbouring edges lead to neighbouring
places of one source, the path does not branch and is kept as a single span.

1. Each edge has an anchor, the smallest hash among its half-length word runs.
   Neighbouring edges with one anchor form a path. Equal edges have equal anchors,
   so anchors met once (most of the corpus) rule their edges out. Anchors whose
   paths are all equal need no more than those paths compared; only where paths
   differ are edges compared one by one. Both kinds are marked in a bit field of
   fixed size; where it fills up, more edges travel, with the same result.
2. The remaining paths and edges meet by 96-bit hash, one for each slice of rows
   that holds them, and all but the earliest are repeats. Repeats known within a
   slice travel as finished spans.
3. Spans of a document are joined with its text, whose other words stay. Texts
   without spans are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bit_field import bit_field, in_field
from tidemark.llm.words import MULTIPLIER, WordHashes, mix, window_hashes

OTHER_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
SPAN_COLUMNS = ["h1", "h2", "id", "text_key", "start", "n_runs", "source_id", "source_start"]


class Paths:
    """The edges of one text, grouped where neighbours have the same anchor.

    ``starts`` and ``lengths`` say which edges form a path, ``anchors`` are the
    paths' anchors.
    """

    def __init__(self, hashes: np.ndarray, words: int):
        self.hashes = hashes
        self.half = (words + 1) // 2
        self.shift = words - self.half
        runs = self.halves(MULTIPLIER)
        count = max(0, len(runs) - self.shift)
        places = np.empty(0, np.int64)
        if count:
            places = np.lib.stride_tricks.sliding_window_view(runs, self.shift + 1).argmin(axis=1) + np.arange(count)
        self.starts = np.flatnonzero(np.diff(places, prepend=-1))
        self.lengths = np.diff(self.starts, append=count)
        self.anchors = runs[places[self.starts]]

    def halves(self, multiplier: np.uint64) -> np.ndarray:
        return window_hashes(self.hashes, self.half, multiplier)

    def content(self, starts: np.ndarray, lengths: np.ndarray, multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
        """Hash of all words of each path; its first and last edge cover them."""
        runs, last = self.halves(multiplier), starts + lengths - 1
        first_edge, last_edge = (runs[at] * multiplier + runs[at + self.shift] for at in (starts, last))
        return mix(mix(first_edge) * multiplier + last_edge + lengths.astype(np.uint64))

    def compared(self, whole: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the ``whole`` paths and of all edges of the ``single`` ones, in text order."""
        edges = np.repeat(single, self.lengths)
        edges[self.starts[whole]] = True
        starts = np.flatnonzero(edges)
        path = np.searchsorted(self.starts, starts, "right") - 1
        return starts, np.where(single[path], 1, self.lengths[path])


def sorted_slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, each in order of ``id``, so that few word runs are in memory at once."""
    for batch in batches:
        order = pc.sort_indices(batch.column("id"))
        yield from (batch.take(order.slice(i, rows)) for i in range(0, len(batch), rows))


def spans_in_slice(ids: pa.Array, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Paths and edges of a slice of rows: the first of each as it is, its repeats as finished spans.

    ``parts`` have two hashes, text key, start, length and row of each path; the list is
    emptied to save memory.
    """
    h1, h2, key, start, length, row = (np.concatenate(column) for column in zip(*parts, strict=True))
    parts.clear()
    source = first_equal(h1)
    copied = (source != np.arange(len(h1))) & (h2 == h2[source])
    same_id = pc.rank(ids, tiebreaker="min").to_numpy()[row]
    itself = copied & (same_id == same_id[source]) & (key == key[source]) & (start == start[source])
    # A repeat goes on while its text and its source both move on by as many words.
    at = np.flatnonzero(copied & ~itself)
    goes_on = (np.diff(at) == 1) & (np.diff(source[at]) == 1)
    for place in (at, source[at]):
        goes_on &= (np.diff(start[place]) == length[at][:-1]) & (np.diff(row[place]) == 0)
    heads = np.flatnonzero(np.concatenate([[True], ~goes_on])[: len(at)])
    runs = np.add.reduceat(length[at], heads) if len(at) else length[at]
    alone = np.flatnonzero(~copied)
    take = np.concatenate([alone, at[heads]])
    none = np.arange(len(take)) < len(alone)
    # The source's own row is in the batch, so finished spans need not meet it again.
    origin = source[take]
    return pa.RecordBatch.from_arrays(
        [
            h1[take].view(np.int64), h2[take].astype(np.int64), ids.take(pa.array(row[take])), key[take].astype(np.int64), start[take].astype(np.int64),
            np.concatenate([length[alone], runs]).astype(np.int64),
            ids.take(pa.array(row[origin], mask=none)), pa.array(start[origin].astype(np.int64), mask=none),
        ],
        SPAN_COLUMNS,
    )


def first_equal(values: np.ndarray) -> np.ndarray:
    """For each value the place of the first one equal to it."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    ordered = values[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(values)])
    del ordered
    first = np.empty(len(values), np.int32)
    first[order] = np.repeat(order[heads], np.diff(heads, append=len(values)))
    return first


def repeated_anchors(docs: DataFrame, words: int, bits: int) -> np.ndarray:
    """Bit field of ``2 ** bits`` cells, two for each anchor that the corpus holds twice.

    The first has a 1 where all paths of the anchor are equal, the second where they differ.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            anchors, contents = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for text in batch.column("text"):
                paths = Paths(hashes.of((text.as_py() or b"").split()), words)
                anchors.append(paths.anchors)
                contents.append(paths.content(paths.starts, paths.lengths))
            anchor, content = np.concatenate(anchors), np.concatenate(contents)
            order = np.lexsort((content, anchor))
            anchor, content = anchor[order], content[order]
            # The first and the last path of an anchor tell whether there are several, and different ones.
            changes = np.diff(anchor) != 0
            ends = np.append(changes, True)[: len(anchor)] | np.insert(changes, 0, True)[: len(anchor)]
            yield pa.RecordBatch.from_arrays([anchor[ends].view(np.int64), content[ends].view(np.int64)], ["anchor", "path"])

    met = docs.select("text").mapInArrow(anchors, "anchor long, path long").repartition("anchor").groupBy("anchor")
    repeated = met.agg(F.count("*").alias("n"), (F.min("path") != F.max("path")).cast("int").alias("differ")).where("n > 1")
    return bit_field(repeated.select(F.shiftleft("anchor", 1).bitwiseOR(F.col("differ")).alias("value")), bits)


def repeated_spans(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 20, bits: int = 27) -> DataFrame:
    """Spans of words covered by runs that start earlier in the corpus as well.

    Returns ``(id, text_key, start, n_runs, source_id, source_start)``: the runs that
    start at word ``start`` and the next ``n_runs - 1`` words also start at
    ``source_start`` and so on of the earlier source, so ``n_runs + words - 1``
    words are repeated. Earlier means a smaller id, or the same id and an earlier
    start. ``text_key`` tells rows with equal ids apart. ``bits`` sizes the bit
    field that every task gets (``2 ** bits / 8`` bytes).
    """
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    field = df.sparkSession.sparkContext.broadcast(repeated_anchors(docs, words, bits))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = WordHashes(), field.value
        for batch in sorted_slices(batches):
            parts = []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or b""
                paths = Paths(hashes.of(text.split()), words)
                cells = paths.anchors << np.uint64(1)
                differ = in_field(known, cells | np.uint64(1), bits)
                starts, lengths = paths.compared(in_field(known, cells, bits) & ~differ, differ)
                if len(starts):
                    h1, h2 = (paths.content(starts, lengths, m) for m in (MULTIPLIER, OTHER_MULTIPLIER))
                    of_text = [np.full(len(starts), value, np.uint32) for value in (xxhash.xxh32_intdigest(text), row)]
                    parts.append((h1, (h2 >> np.uint64(32)).astype(np.uint32), of_text[0], starts.astype(np.int32), lengths.astype(np.int32), of_text[1]))
            if parts:
                yield spans_in_slice(batch.column("id"), parts)

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"h1 long, h2 long, id {id_type}, text_key long, start long, n_runs long, source_id {id_type}, source_start long"
    alone = F.col("source_start").isNull()
    same = Window.partitionBy("h1", "h2", alone, F.when(~alone, F.col("start")))
    here, first = F.struct("id", "text_key", "start"), F.col("first")
    repeats = (
        docs.mapInArrow(edges, schema)
        .withColumn("first", F.when(alone, F.min(here).over(same)))
        .where(~alone | (first != here))
        .select(
            "id", "text_key", "start", "n_runs",
            F.coalesce("first.id", "source_id").alias("source_id"), F.coalesce("first.start", "source_start").alias("source_start"),
        )
    )
    order = Window.partitionBy("id").orderBy("text_key", "start")
    follows = (
        (F.lag("text_key").over(order) == F.col("text_key"))
        & F.lag("source_id").over(order).eqNullSafe(F.col("source_id"))
        & (F.lag(F.col("start") + F.col("n_runs")).over(order) == F.col("start"))
        & (F.lag(F.col("source_start") + F.col("n_runs")).over(order) == F.col("source_start"))
    )
    return (
        repeats.withColumn("head", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
        .withColumn("path", F.sum("head").over(order))
        .groupBy("id", "path")
        .agg(
            F.first("text_key").alias("text_key"), F.min("start").alias("start"), F.sum("n_runs").alias("n_runs"),
            F.first("source_id").alias("source_id"), F.min("source_start").alias("source_start"),
        )
        .drop("path")
    )


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 20, bits: int = 27) -> DataFrame:
    """``(<id_column>, n_words, n_removed, kept_text)``, one row per row of ``df``.

    Words are what white space (\\x20, \\x09-\\x0D) separates. Every word that lies
    in a run of ``words`` words that also starts earlier goes; ``kept_text`` has
    the others, joined by single spaces. What is earlier is judged on the input.
    NULL texts have no words. Rows equal in id and text are one document.
    """
    spans = repeated_spans(df, id_column, text_column, words, bits)
    by_document = spans.groupBy("id").agg(F.collect_list(F.struct("text_key", "start", "n_runs")).alias("spans")).checkpoint()
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    field = df.sparkSession.sparkContext.broadcast(bit_field(by_document.select(F.xxhash64("id").alias("value")), bits))

    def having_spans(wanted: bool) -> DataFrame:
        """Documents that may have spans, or those that surely have none."""

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = in_field(field.value, batch.column("value").to_numpy().view(np.uint64), bits)
                yield batch.filter(pa.array(found == wanted)).select(["id", "text"])

        return docs.withColumn("value", F.xxhash64("id")).mapInArrow(pick, docs.schema)

    found = by_document.withColumnRenamed("id", "span_id")
    joined = having_spans(True).join(found, F.col("id").eqNullSafe(F.col("span_id")), "left").select("id", "text", "spans")
    whole = having_spans(False).withColumn("spans", F.lit(None).cast(by_document.schema["spans"].dataType))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, 1000) for batch in batches for i in range(0, len(batch), 1000)):
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                parts = (text or b"").split()
                keep = np.ones(len(parts), bool)
                if spans.is_valid:
                    key = xxhash.xxh32_intdigest(text or b"")
                    keys, starts, runs = (spans.values.field(i).to_numpy() for i in range(3))
                    mine = keys == key
                    for start, n in zip(starts[mine].tolist(), runs[mine].tolist(), strict=True):
                        keep[start : start + n + words - 1] = False
                totals.append(len(parts))
                removed.append(len(parts) - int(keep.sum()))
                kept.append(b" ".join([parts[i] for i in np.flatnonzero(keep)] if removed[-1] else parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    cut_docs = joined.union(whole).mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept_text string")
    return cut_docs.withColumnRenamed("id", id_column)
