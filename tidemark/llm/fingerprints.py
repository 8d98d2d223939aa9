"""Compression-like similarity of texts from their Lempel-Ziv phrases.

A text is parsed from left to right into phrases: each is the longest phrase
seen so far and one more word. Texts that compress well together share
phrases. A fingerprint holds the smallest hashes of the distinct phrases, from
which the overlap of two texts' phrase sets can be estimated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def phrases(text: str, longest_word: int = 32) -> set[bytes]:
    """Distinct phrases of a text. Words are cut every ``longest_word`` bytes."""
    known: set[bytes] = set()
    phrase = b""
    for word in text.encode().split():
        for part in [word] if len(word) <= longest_word else [word[i : i + longest_word] for i in range(0, len(word), longest_word)]:
            phrase += b" " + part
            if phrase not in known:
                known.add(phrase)
                phrase = b""
    return known


def fingerprint(text: str | None, size: int = 128) -> str:
    """Base64 of the ``size`` smallest 32-bit phrase hashes, in order; empty for a text without words."""
    found = phrases(text or "")
    hashes = np.unique(np.fromiter(map(xxhash.xxh32_intdigest, found), np.uint32, len(found)))
    return base64.b64encode(hashes[:size].astype("<u4").tobytes()).decode()


def likeness(a: str, b: str, size: int = 128) -> float:
    """Estimated share of common phrases, from 0 to 1; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), "<u4") for x in (a, b))
    smallest = np.union1d(a, b)[:size]
    return float(np.isin(smallest, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def add_fingerprints(df: DataFrame, text_column: str = "text", column: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each text in ``column``, replaced if there; NULL counts as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text) for text in texts.to_pylist()], pa.string())

    return df.withColumn(column, of(text_column))


def compare_with_successor(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None) -> DataFrame:
    """How a text's fingerprint reacts to an edit of half the text, and to another text.

    The successor of a document is the one with the next larger numeric id; the
    last one's is the first. The edited text has its last ``n_chars // 2`` characters
    replaced by the first as many of the successor's text, or by all of it. Returns
    ``(<id_column>, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited,
    near_next)`` for each row; the two likenesses are to the edited text and to the
    successor's. NULL texts count as empty; equal ids follow one another by text.

    Rows are sorted within ranges of ids. The first row of each range also goes
    to the end of the range before it, so texts are moved once.
    """
    docs = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    buckets = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = sorted(set(docs.approxQuantile("id", [i / buckets for i in range(1, buckets)], 0.1 / buckets)))
    bucket = sum((F.when(F.col("id") >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    ranged = docs.withColumn("bucket", bucket)
    firsts = sorted((r.bucket, r.first) for r in ranged.groupBy("bucket").agg(F.min("id").alias("first")).collect())
    before = [F.when(F.col("id") == first, F.lit(firsts[i - 1][0])) for i, (_, first) in enumerate(firsts)]
    places = F.array(
        F.struct(F.col("bucket"), F.lit(False).alias("edge")),
        F.struct(F.coalesce(*before, F.lit(None).cast("int")).alias("bucket"), F.lit(True).alias("edge")),
    )
    ordered = (
        ranged.select("id", "text", F.explode(places).alias("at"))
        .where("at.bucket is not null")
        .select("id", "text", "at.bucket", "at.edge")
        .repartition(len(firsts) or 1, "bucket")
        .sortWithinPartitions("bucket", "edge", "id", "text")
    )
    names = ["id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key, text, bucket, edge = row
                if edge and last is None:
                    continue
                own = fingerprint(text)
                if last is not None and last[2] == bucket:
                    before, edit = last[1], len(last[1]) // 2
                    edited = before[: len(before) - edit] + text[:edit]
                    other = fingerprint(edited)
                    out.append((last[0], len(before), edited, last[3], other, likeness(last[3], other), likeness(last[3], own)))
                last = None if edge else (key, text, bucket, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(compare, schema).withColumnRenamed("id", id_column)
