"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two documents link when their shingle sets reach a given Jaccard similarity.
Sets that similar must agree early when both list their shingles in one common
order, so only the start of each list (its prefix) is indexed:

* Shingles that few documents hold come first and are indexed one by one.
* Frequent shingles come last. Alone they would bring together everything that
  quotes a common passage, so two neighbours in the list form one key. The
  prefix is extended until two similar sets must hold such a pair in common:
  they differ in at most ``(1 - s) / s`` of their shingles, and every
  difference can part one pair only.

Documents that share a key form a group. Copies of a text share many keys, so
groups of about the same size and with the same smallest member are merged and
compared once. Groups are cut where sizes leave a gap that no similar pair spans.

Groups are compared in blocks of bounded size. Parity bits of the sets, far shorter
than the sets, first show which documents have no similar one in their block. The
others come together again with whole shingle sets, and the block returns only the
links that join documents not yet joined, at most one for each of its documents:

1. Small groups share blocks. Large ones are dealt into lots, and a few documents
   (hubs) come to every lot, which joins the lots of most groups of copies.
2. Lots are compared with each other only in groups that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bit_field import bit_field, in_field
from tidemark.llm.components import connected_components
from tidemark.llm.words import MULTIPLIER, WordHashes, mix, shingle_set

#: Comparing a set costs as much as this many shingles, besides its own.
SET_COST = 250


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a shingle set is indexed; ``frequent`` is sorted."""
    common = np.searchsorted(frequent, shingles, "right") > np.searchsorted(frequent, shingles)
    rare, common = shingles[~common], shingles[common]
    size = len(shingles)
    prefix = size - -(-percent * size // 100) + 1
    extended = prefix + (100 - percent) * size // percent + 1
    common = common[: max(0, extended - len(rare))]
    return np.concatenate([rare[:prefix], mix(common[:-1] * MULTIPLIER + common[1:])])


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit per hash cell: whether the set has an odd number of shingles there.

    There are about two cells per shingle, a power of two. Halves of a longer
    row of bits can be folded by exclusive or into the row of a smaller set.
    """
    cells = 1 << max(6, int(2 * len(shingles)).bit_length())
    odd = np.bincount((shingles >> np.uint64(16)).astype(np.int64) & (cells - 1), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Parity bits, one row per set, folded to ``width`` 64-bit words."""
    while bits.shape[-1] > width:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def near_others(block: pa.Table, percent: int) -> pa.Table:
    """Rows of a block whose set may be similar to one of another part.

    Sets differ in at least as many shingles as their parity bits do, so no similar pair is lost.
    """
    block = block.sort_by("n")
    n, part = block.column("n").to_numpy(), block.column("part").to_numpy()
    end = np.searchsorted(n * percent, n * 100, "right")
    sketches = block.column("bits").to_pylist()
    widths, starts = np.unique(np.fromiter((len(s) // 8 for s in sketches), np.int64, len(sketches)), return_index=True)
    stops = np.append(starts[1:], len(n))
    bits = [np.frombuffer(b"".join(sketches[a:b]), np.uint64).reshape(b - a, -1) for a, b in zip(starts, stops, strict=True)]
    near = np.zeros(len(n), bool)
    for one, width in enumerate(widths.tolist()):
        for other in range(one, len(widths)):
            if end[stops[one] - 1] <= starts[other]:
                break
            others = folded(bits[other], width)
            for i in range(starts[one], stops[one]):
                low, high = max(i + 1, starts[other]), min(end[i], stops[other])
                if low < high:
                    apart = np.bitwise_count(others[low - starts[other] : high - starts[other]] ^ bits[one][i - starts[one]]).sum(axis=1, dtype=np.int64)
                    found = ((100 + percent) * apart <= (100 - percent) * (n[i] + n[low:high])) & (part[low:high] != part[i])
                    near[low:high] |= found
                    near[i] |= found.any()
    return block.select(["block", "low", "high", "text_set", "part"]).filter(pa.array(near))


def packed(shingles: np.ndarray) -> bytes:
    """The first 48 bits of each shingle, enough to tell those of one block apart."""
    return shingles.astype("<u8").view("<u2").reshape(-1, 4)[:, 1:].tobytes()


def unpacked(sets: list[bytes]) -> np.ndarray:
    parts = np.frombuffer(b"".join(sets), "<u2").reshape(-1, 3).astype(np.uint64)
    return parts[:, 0] | parts[:, 1] << np.uint64(16) | parts[:, 2] << np.uint64(32)


def links_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Links that join the parts of a block's documents, each needed one once.

    A document's shared shingles lead to all documents that hold them, which
    counts its whole intersection with each. Documents already joined to the
    one compared first need no turn of their own: pairs among them are joined,
    and others meet them in their own turn.
    """
    text_set, n = block.column("text_set").to_numpy(), block.column("n").to_numpy()
    _, part = np.unique(block.column("part").to_numpy(), return_inverse=True)
    owner = np.repeat(np.arange(len(n)), n)
    _, shingle, held = np.unique(unpacked(block.column("shingles").to_pylist()), return_inverse=True, return_counts=True)
    shared = held[shingle] > 1
    owner, shingle = owner[shared], shingle[shared]
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle, minlength=len(held)))
    own = np.searchsorted(owner, np.arange(len(n) + 1))
    weight = np.bincount(owner, held[shingle], len(n))
    first = int(np.lexsort((weight, np.bincount(part)[part]))[-1])
    left, right = [], []
    for i in np.argsort(-weight, kind="stable").tolist():
        if part[i] == part[first] and i != first:
            continue
        mine = shingle[own[i] : own[i + 1]]
        sizes = held[mine]
        places = np.repeat(ends[mine] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        counts = np.bincount(by_shingle[places], minlength=1)
        others = np.flatnonzero(counts)
        counts = counts[others]
        near = others[(100 * counts >= percent * (n[i] + n[others] - counts)) & (part[others] != part[i])]
        if len(near):
            joined, at = np.unique(part[near], return_index=True)
            left += [text_set[i]] * len(at)
            right += text_set[near[at]].tolist()
            part[np.isin(part, joined)] = part[i]
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def repeated_values(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur more than once in all, ascending, and how often; empties ``sets`` to save memory."""
    values = np.concatenate(sets)
    sets.clear()
    values.sort()
    again = np.concatenate([[False], values[1:] == values[:-1], [False]])
    starts = np.flatnonzero(again[1:] & ~again[:-1])
    ends = np.flatnonzero(again[:-1] & ~again[1:])
    return values[starts], ends - starts + 1


def frequent_shingles(counted: DataFrame, least: int, most: int) -> np.ndarray:
    """Shingles of at least ``least`` documents, the ``most`` most frequent of them.

    ``counted`` has shingles and how many documents of a part of the table hold each.
    """
    total = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    found = total.orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def text_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(id, text_set, n, bits, repeated)``: every document's shingle set by key, size and parity bits.

    ``bits`` are given once for equal sets of an Arrow batch. The batch's last row also has the
    shingles that the batch repeats and how often. Shingles that occur once in a batch are not
    counted, so counts are a little low. They only decide the order in which shingles are
    indexed, never which documents link.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            seen, keys, sizes, bits, sets = {None}, [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(hashes, text.as_py(), words)
                own = set_key(shingles) if len(shingles) else None
                bits.append(None if own in seen else parity_bits(shingles))
                keys.append(own)
                sizes.append(len(shingles))
                sets.append(shingles)
                seen.add(own)
            if not sets:
                continue
            values, counts = repeated_values(sets)
            pairs = pa.StructArray.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], ["shingle", "n"])
            repeated = pa.ListArray.from_arrays(pa.array([0] * len(keys) + [len(pairs)], pa.int32()), pairs)
            columns = [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary()), repeated]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "text_set", "n", "bits", "repeated"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"id {id_type}, text_set long, n long, bits binary, repeated array<struct<shingle:long,n:long>>")


def indexed(docs: DataFrame, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """``(text_set, n, key)`` for every key of every shingle set.

    The keys, most of which one set alone holds, are the bulk of the work's data. They go
    straight into the shuffle and have 48 bits; keys that become equal only bring more sets together.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            seen = set()
            for start in range(0, len(batch), 1000):
                found = {}
                for text in batch.column("text").slice(start, 1000).to_pylist():
                    if len(shingles := shingle_set(hashes, text, words)) and (own := set_key(shingles)) not in seen:
                        found[own] = len(shingles), index_keys(shingles, frequent.value, percent) >> np.uint64(16)
                        seen.add(own)
                if found:
                    sizes, keys = zip(*found.values(), strict=True)
                    times = [len(k) for k in keys]
                    columns = [np.repeat(np.array(x, np.int64), times) for x in (list(found), sizes)]
                    yield pa.RecordBatch.from_arrays([*columns, np.concatenate(keys).view(np.int64)], ["text_set", "n", "key"])

    return docs.select("text").mapInArrow(index, "text_set long, n long, key long")


def near_duplicates(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 75,
    frequent_from: int = 50,
    most_frequent: int = 500_000,
    hubs: int = 8,
    lot_shingles: int = 500_000,
) -> DataFrame:
    """``(<id_column>, n_shingles, component_id)``, one row per row of ``df``.

    ``component_id`` is the smallest id reachable through links, the row's own
    included. Words are what white space (\\x20, \\x09-\\x0D) separates, with
    A-Z in lower case. Texts of fewer than ``words`` words are one shingle;
    NULL and blank texts have none and link with nothing. Rows with equal text
    and id come out as often as they came in. ``most_frequent`` bounds the
    list that every task gets (8 bytes each). It, ``frequent_from``, the number of
    ``hubs`` and the ``lot_shingles`` that are compared at once change speed, not results.
    """
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    members = text_sets(docs, words).checkpoint()
    counted = members.select(F.explode("repeated").alias("pair")).select("pair.*")
    frequent = df.sparkSession.sparkContext.broadcast(frequent_shingles(counted, frequent_from, most_frequent))
    groups = similar_sizes(merged_groups(indexed(docs, words, percent, frequent)), percent).checkpoint()
    sketches = members.where("bits is not null").select("text_set", "n", "bits").dropDuplicates(["text_set"])

    def compared(rows: DataFrame) -> DataFrame:
        """Links found in blocks of ``(block, low, high, text_set, part)``."""
        blocks = rows.distinct().join(sketches, "text_set").groupBy("block", "low", "high")
        near = blocks.applyInArrow(lambda block: near_others(block, percent), "block long, low long, high long, text_set long, part long").checkpoint()
        blocks = near.join(shingle_sets(docs, members, near, words), "text_set").groupBy("block", "low", "high")
        return blocks.applyInArrow(lambda block: links_in_block(block, percent), "a long, b long").checkpoint()

    lots = F.ceil(F.col("total") / lot_shingles)
    small, large = groups.where(lots == 1), groups.where(lots > 1).withColumn("lots", lots)
    shared_blocks = 1 + (small.agg(F.sum(F.col("n") + SET_COST)).first()[0] or 0) // lot_shingles
    in_order = Window.partitionBy("head", "scale", "band").orderBy("text_set")
    group = F.xxhash64("head", "scale", "band").alias("block")
    lot = F.pmod(F.xxhash64("text_set"), "lots")
    every_lot = F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)
    dealt = large.withColumn("place", F.row_number().over(in_order)).select(
        group, F.explode(F.when(F.col("place") <= hubs, every_lot).otherwise(F.array(lot))).alias("low"), "text_set"
    )
    together = small.select(F.pmod("head", F.lit(shared_blocks)).alias("block"), F.lit(-1).cast("long").alias("low"), "text_set")
    links = compared(together.union(dealt).select("block", "low", F.col("low").alias("high"), "text_set", F.col("text_set").alias("part")))
    parts = connected_components(links)

    if not large.isEmpty():
        whole = Window.partitionBy("head", "scale", "band")
        apart = with_parts(large, parts).select("*", F.min("part").over(whole).alias("least"), F.max("part").over(whole).alias("most")).where("least <> most")
        pairs = apart.select(group, lot.alias("lot"), F.explode(every_lot).alias("other"), "text_set", "part").where("lot <> other")
        links = links.union(compared(pairs.select("block", F.least("lot", "other").alias("low"), F.greatest("lot", "other").alias("high"), "text_set", "part")))
        parts = connected_components(links)
    return (
        with_parts(members.drop("bits", "repeated"), parts)
        .transform(with_smallest_id)
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")
    )


def merged_groups(rows: DataFrame) -> DataFrame:
    """``(head, scale, text_set, n)``: the documents of each key that several hold.

    Keys with the same smallest member and about as many members are one group.
    """
    by_key = Window.partitionBy("key")
    ends = rows.select("text_set", "n", *(f("text_set").over(by_key).alias(name) for f, name in ((F.min, "head"), (F.max, "last"), (F.count, "size"))))
    return ends.where("head <> last").select("head", F.ceil(F.log2("size")).alias("scale"), "text_set", "n").distinct()


def similar_sizes(groups: DataFrame, percent: int) -> DataFrame:
    """Groups cut into bands where the next larger set is too large to be similar.

    Adds ``band`` and ``total``, the cost of all its sets. Sets alone in a band go.
    """
    by_size = Window.partitionBy("head", "scale").orderBy("n")
    band = Window.partitionBy("head", "scale", "band")
    gap = (F.lag("n").over(by_size) * 100 < percent * F.col("n")).cast("int")
    cut = groups.withColumn("gap", F.coalesce(gap, F.lit(0))).withColumn("band", F.sum("gap").over(by_size)).drop("gap")
    return cut.select("*", F.sum(F.col("n") + SET_COST).over(band).alias("total"), F.count("*").over(band).alias("size")).where("size > 1").drop("size")


def with_parts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``part``: the component of the row's text set; a set without links is its own."""
    found = parts.select(F.col("node").alias("text_set"), F.col("component").alias("part"))
    return rows.join(found, "text_set", "left").withColumn("part", F.coalesce("part", "text_set"))


def with_smallest_id(rows: DataFrame) -> DataFrame:
    """``component_id``: the smallest id of the row's part; rows without a part have their own."""
    lowest = rows.where("part is not null").groupBy("part").agg(F.min("id").alias("low_id"))
    return rows.join(lowest, "part", "left").withColumn("component_id", F.coalesce("low_id", "id"))


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a whole shingle set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def shingle_sets(docs: DataFrame, members: DataFrame, rows: DataFrame, words: int, bits: int = 26) -> DataFrame:
    """``(text_set, n, shingles)`` of every text set in ``rows``.

    Only one document of each is cut into shingles again. Tasks know them by
    a bit field of ``2 ** bits`` cells; where it fills up, more are cut, with the
    same result.
    """
    used = members.join(rows.select("text_set").distinct(), "text_set").groupBy("text_set").agg(F.min("id").alias("id"))
    field = docs.sparkSession.sparkContext.broadcast(bit_field(used.select(F.xxhash64("id").alias("value")), bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            batch = batch.filter(pa.array(in_field(field.value, batch.column("value").to_numpy().view(np.uint64), bits)))
            found = {}
            for text in batch.column("text").to_pylist():
                if len(s := shingle_set(hashes, text, words)):
                    found[set_key(s)] = (len(s), packed(s))
            sizes, sets = zip(*found.values(), strict=True) if found else ((), ())
            columns = [pa.array(found.keys(), pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["text_set", "n", "shingles"])

    found = docs.select(F.xxhash64("id").alias("value"), "text").mapInArrow(cut, "text_set long, n long, shingles binary")
    return found.dropDuplicates(["text_set"])
