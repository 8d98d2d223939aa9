"""Benchmark items inside documents, found with Spark SQL functions alone.

Every window of a document as long as an item counts. A window similar enough must
share one of the item's rarest shingles of words, as the others together weigh too
little, so a join on these finds all places to look at. Each window there is
compared exactly, shingle by shingle; none is lost to an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words_of(text: str) -> Column:
    """Lower-case runs of letters and digits; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), F.array().cast("array<string>"))


def shingles_of(words: str, size: int) -> Column:
    """Each run of ``size`` words as one string, in order."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<string>"))


def letters_in(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.75,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """``(<id_column>, <item_column>, start, n_words, similarity)``: the best window for each item a document holds.

    The similarity is that of the shingle sets, each shingle weighed by its letters;
    ``start`` counts words from 0. Items of fewer than ``words`` words are too common
    to tell, and are left out, as are NULL texts. Equal items are all reported. Rows
    with the same id count as one document. Small tables, of up to ``broadcast_rows``
    rows by count, are sent to every task; larger ones are joined by shuffle.
    """

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if table.count() <= broadcast_rows else table

    docs = documents.select(F.col(id_column).alias("id"), words_of(text_column).alias("words")).where(F.size("words") >= words)
    items = (
        benchmark.select(F.col(item_column).alias("item"), words_of(text_column).alias("words"))
        .where(F.size("words") >= words)
        .select("item", F.size("words").alias("length"), F.array_distinct(shingles_of("words", words)).alias("item_shingles"))
        .distinct()
        .withColumn("letters", letters_in(F.col("item_shingles")))
        .checkpoint()
    )
    # A shingle is looked up unless it and all more frequent ones weigh too little to make a window similar.
    rarest_first = Window.partitionBy("item", "item_shingles").orderBy("items", "shingle")
    wanted = (
        items.withColumn("shingle", F.explode("item_shingles"))
        .withColumn("items", F.count("*").over(Window.partitionBy("shingle")))
        .withColumn("rest", F.col("letters") - F.sum(F.length("shingle")).over(rarest_first) + F.length("shingle"))
        .where(F.col("rest") / F.col("letters") >= similarity)
        .select("item", "length", F.xxhash64(F.split("shingle", " ")).alias("shingle"))
        .distinct()
        .checkpoint()
    )
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - words),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i + 1, words)).alias("shingle")),
    )
    places = (
        docs.select("id", F.inline(runs))
        .join(small(wanted), "shingle")
        .groupBy("id", "item", "length")
        .agg(F.collect_set("at").alias("places"))
        .checkpoint()
    )
    pairs = (
        docs.join(small(places), "id")
        .select("id", "item", "length", "places", shingles_of("words", words).alias("shingles"))
        .join(small(items), ["item", "length"])
    )
    reach = F.col("length") - words

    def first_around(at: Column) -> Column:
        return F.greatest(at - reach, F.lit(0))

    def shared(shingles: Column) -> Column:
        return letters_in(F.array_intersect(shingles, "item_shingles"))

    def compared(start: Column) -> Column:
        window = F.slice("shingles", start + 1, reach + 1)
        return F.struct((shared(window) / letters_in(F.array_union(window, "item_shingles"))).alias("similarity"), start.alias("start"))

    # All windows around a place together must hold enough of the item before each is compared.
    likely = F.filter("places", lambda at: shared(F.slice("shingles", first_around(at) + 1, 2 * reach + 1)) / F.col("letters") >= similarity)
    starts = F.array_distinct(F.flatten(F.transform(likely, lambda at: F.sequence(first_around(at), at))))
    found = pairs.select("id", "item", "length", F.inline(F.transform(starts, compared))).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", -F.col("start"), "length")).alias("best")
    return found.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_column),
        F.col("item").alias(item_column),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("n_words"),
        F.col("best.similarity").alias("similarity"),
    )
