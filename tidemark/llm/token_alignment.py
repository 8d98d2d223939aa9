"""How the tokens of two tokenizers lie over the same text.

Where tokens of both end at the same byte, the text falls into groups. A byte range of a
text gives a fragment: tokens of a group that began before it, whole groups, and tokens
of a group that ends after it. Joining neighbours closes the group between them and may
be done in any order, so the ranges of a long text are worked on by different tasks and
then joined as a tree.

Neither tokenizer has tokens that reach across a space between two words. Each distinct
part of the texts between such spaces is therefore tokenized once in a while, not every
time that it occurs.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.byte_bpe import SPLIT_PATTERN

#: SentencePiece writes spaces as this character, so it can't give it back.
SPACE = "▁"
#: A space after another character than white space: no token reaches across it.
PART_START = re.compile(r" (?<=\S )")
#: White space and a space.
BEFORE_SPACE = [f"{c} " for c in map(chr, range(0x3001)) if c.isspace()]
#: One token pair as a number: the first tokenizer's id in the upper half.
SHIFT = 32
#: What groups add to the numbers of their text.
NUMBERS = ("n_a", "n_b", "n_groups", "n_best", "count_sum")
#: Neighbouring fragments that one task joins.
JOINED = 16

FRAGMENT = (
    "row long, id {id}, range int, head_a array<int>, head_b array<int>, groups string, tail_a array<int>, tail_b array<int>,"
    "n_a long, n_b long, n_groups long, n_best long, count_sum long"
)


class Fragment(NamedTuple):
    """A byte range: an open beginning, whole groups with their ``NUMBERS``, and an open end."""

    head: tuple[list[int], list[int]]
    groups: str
    numbers: np.ndarray
    tail: tuple[list[int], list[int]]


def byte_level_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and ranks of a byte-level BPE tokenizer in the JSON of ``tokenizers``.

    Such files write each byte as a character: printable ones as themselves, the others
    as the characters from U+0100 on.
    """
    model = json.loads(text)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    merged = {left + right: model["vocab"][left + right] for left, right in merges}
    if list(merged.values()) != sorted(merged.values()):
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    ranks = {token: i for token, i in model["vocab"].items() if token in byte_of} | merged
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in ranks.items()}


def parts_of(text: str | None) -> list[str]:
    """The parts of a text that are tokenized on their own, each without the space before it."""
    if not text:
        return []
    if text.startswith(" ") or any(map(text.__contains__, BEFORE_SPACE)):
        return PART_START.split(text)
    return text.split(" ")


class Aligner:
    """Lines up a byte-level tokenizer, given by its ranks, with a SentencePiece model.

    ``counts`` holds sorted pairs of tokens, how many links each has and whether no pair
    with the same second token has more. Up to ``remember`` parts of texts are remembered
    from one batch to the next.
    """

    def __init__(self, ranks: dict[bytes, int], pieces: bytes, counts: tuple[np.ndarray, ...] | None = None, remember: int = 400_000):
        self.ranks, self.model, self.counts, self.remember = ranks, pieces, counts, remember
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.space = self.pieces.piece_to_id(SPACE)
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.size_b = np.array([
            1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).replace(SPACE, " ").encode())
            for i in range(self.pieces.get_piece_size())
        ])
        # Each id with what may follow it: the next id, the second tokenizer's part, the next group, nothing.
        self.written = np.array([f"{i}{mark}" for i in range(max(len(self.size_a), len(self.size_b))) for mark in (",", "|", ";", "")], object)
        # The place of each remembered part, and the groups and numbers at that place.
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = np.empty((0, len(NUMBERS)), np.int64)

    def __reduce__(self):
        return Aligner, (self.ranks, self.model, self.counts, self.remember)

    def tokenize(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each part with the space before it."""
        ids = self.pieces.encode(parts, num_threads=1)
        return [self.byte_level.encode_ordinary(f" {part}") for part in parts], [x or [self.space] for x in ids]

    def line_up(self, a: list[list[int]], b: list[list[int]]) -> tuple[np.ndarray, ...]:
        """Both tokenizers' ids of several parts end to end, and the places where their tokens end.

        Between two neighbouring ends lie the bytes that one pair of tokens shares, so
        there is one link for each end. Returns both id arrays, which tokenizers' tokens
        end there (bits 1 and 2), and the place of each link's tokens.
        """
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 0, np.int8)
        marks[ends_a] = 1
        marks[ends_b] |= 2
        marks = marks[marks > 0]
        return ids_a, ids_b, marks, np.cumsum(marks & 1) - (marks & 1), np.cumsum(marks >> 1) - (marks >> 1)

    def measure(self, a: list[list[int]], b: list[list[int]]) -> tuple[list[str], np.ndarray]:
        """Groups and numbers of tokens over the same bytes, for each of several parts."""
        ids_a, ids_b, marks, at_a, at_b = self.line_up(a, b)
        sizes_a, sizes_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        part = np.repeat(np.arange(len(a)), sizes_a)[at_a]
        common = marks == 3
        numbers = [sizes_a, sizes_b, np.bincount(part[common], minlength=len(a))]
        for values in self.look_up(ids_a[at_a] << SHIFT | ids_b[at_b]):
            sums = np.zeros(len(a), np.int64)
            np.add.at(sums, part, values)
            numbers.append(sums)

        # Each group's tokens of the first tokenizer are written before those of the second.
        last_a, last_b = at_a[common] + 1, at_b[common] + 1
        group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=0))
        group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=0))
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        marks_a, marks_b = np.zeros_like(ids_a), np.zeros_like(ids_b)
        marks_a[last_a - 1], marks_b[last_b - 1], marks_b[np.cumsum(sizes_b) - 1] = 1, 2, 3
        written[np.arange(len(ids_a)) + np.append(0, last_b)[group_a]] = 4 * ids_a + marks_a
        written[np.arange(len(ids_b)) + last_a[group_b]] = 4 * ids_b + marks_b
        tokens, ends = self.written[written].tolist(), np.cumsum(sizes_a + sizes_b).tolist()
        groups = ["".join(tokens[start:end]) for start, end in zip([0, *ends], ends, strict=False)]
        return groups, np.stack(numbers, axis=1)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair is the most frequent one of its second token, and its count; unknown pairs have none."""
        if self.counts is None or not len(self.counts[0]):
            return np.zeros((2, len(pairs)), np.int64)
        keys, counts, best = self.counts
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        known = keys[at] == pairs
        return known & best[at], np.where(known, counts[at], 0)

    def remember_parts(self, parts: set[str]) -> None:
        """Have a description of each part at hand."""
        if len(self.places) > self.remember:
            self.places.clear()
            self.groups.clear()
            self.numbers = self.numbers[:0]
        new = list(parts.difference(self.places))
        for start in range(0, len(new), 20_000):
            some = new[start : start + 20_000]
            groups, numbers = self.measure(*self.tokenize(some))
            self.places.update(zip(some, range(len(self.groups), len(self.groups) + len(some)), strict=True))
            self.groups += groups
            self.numbers = np.concatenate([self.numbers, numbers])

    def count_pairs(self, parts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs in parts that occur so many times, and their numbers of links."""
        names, found = list(parts), []
        for start in range(0, len(names), 20_000):
            some = names[start : start + 20_000]
            a, b = self.tokenize(some)
            ids_a, ids_b, _, at_a, at_b = self.line_up(a, b)
            times = np.repeat([parts[name] for name in some], list(map(len, a)))
            found.append(sum_by_key(ids_a[at_a] << SHIFT | ids_b[at_b], times[at_a]))
        return sum_by_key(*map(np.concatenate, zip(*found, strict=True))) if found else (np.empty(0, np.int64),) * 2

    def cut(self, part: str, at: int) -> tuple[tuple[list, list], ...]:
        """A part's tokens by a byte in it: groups before it, those of a group around it that end before and after, groups after."""
        ((a,), (b,)) = self.tokenize([part])
        ends = [np.cumsum(sizes[ids]) for sizes, ids in ((self.size_a, a), (self.size_b, b))]
        common = np.append(0, np.intersect1d(*ends))
        bounds = common[common <= at].max(), at, common[common >= at].min()
        places = [[0, *np.searchsorted(x, bounds, side="right").tolist(), len(x)] for x in ends]
        return tuple((a[i:j], b[k:m]) for i, j, k, m in zip(places[0], places[0][1:], places[1], places[1][1:], strict=False))

    def fragment(self, parts: list[str], skip: int, stop: int) -> Fragment:
        """The fragment of a byte range that begins ``skip`` bytes into the first part and ends ``stop`` bytes into the last (0: whole)."""
        head, tail, first, last = ([], []), ([], []), ([], []), ([], [])
        if skip:
            (_, _, head, first), parts = self.cut(parts[0], skip), parts[1:]
        if stop:
            (last, tail, _, _), parts = self.cut(parts[-1], stop), parts[:-1]
        places = [self.places[part] for part in parts]
        found = Fragment(([], []), ";".join([self.groups[place] for place in places]), self.numbers[places].sum(axis=0), tail)
        if skip:
            found = self.join(self.closed(first)._replace(head=head), found)
        if stop:
            found = self.join(found._replace(tail=([], [])), self.closed(last)._replace(tail=tail))
        return found

    def closed(self, tokens: tuple[list[int], list[int]]) -> Fragment:
        """Tokens over the same bytes as whole groups."""
        nothing = [], []
        if not tokens[0]:
            return Fragment(nothing, "", np.zeros(len(NUMBERS), np.int64), nothing)
        (groups,), (numbers,) = self.measure([tokens[0]], [tokens[1]])
        return Fragment(nothing, groups, numbers, nothing)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """Two neighbouring fragments as one."""
        between = self.closed((left.tail[0] + right.head[0], left.tail[1] + right.head[1]))
        groups = ";".join(filter(None, (left.groups, between.groups, right.groups)))
        return Fragment(left.head, groups, left.numbers + between.numbers + right.numbers, right.tail)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], np.append(0, np.cumsum(values[order]))
    ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], len(keys) > 0))
    return keys[ends], np.diff(values[np.append(0, ends + 1)])


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of about ``size`` bytes: the parts they touch, and where they begin in the first and end in the last.

    No part is cut twice, so one part longer than a range makes the range longer.
    """
    parts = parts_of(text)
    ends = np.cumsum([len(part.encode()) + 1 for part in parts])
    cuts, begins = np.arange(size, ends[-1], size), ends - np.diff(ends, prepend=0)
    inside = np.searchsorted(ends, cuts)
    first = np.append(True, inside[1:] != inside[:-1])
    bounds = [(0, 0), *zip(inside[first].tolist(), (cuts - begins[inside])[first].tolist(), strict=True), (len(parts) - 1, 0)]
    for (start, skip), (end, stop) in zip(bounds, bounds[1:], strict=False):
        yield " ".join(parts[start : end + 1]), skip, stop


def as_batch(fragments: list[tuple[int, object, int, Fragment]], schema: pa.Schema) -> pa.RecordBatch:
    """Fragments with their row, id and range as a batch."""
    rows, ids, ranges, found = zip(*fragments, strict=True)
    heads, groups, numbers, tails = zip(*found, strict=True)
    columns = [rows, ids, ranges, *zip(*heads, strict=True), groups, *zip(*tails, strict=True), *np.array(numbers).T]
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


def align_tokens(
    df: DataFrame,
    byte_level: str,
    pieces: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    range_bytes: int = 1 << 16,
    pairs_at_once: int = 4_000_000,
) -> DataFrame:
    """How the tokens of two tokenizers line up in every text.

    The first tokenizer is given by its JSON and reads a space and the text; the second
    is a SentencePiece model that adds this space itself, keeps texts as they are and
    falls back to bytes. Strings that name special tokens are ordinary text.

    Returns for each row its id column and

    * ``n_a``, ``n_b``: numbers of tokens;
    * ``groups``: their ids between common ends, as ``a1,a2|b1;a3|b2,b3``, and ``n_groups``;
    * ``n_links``: pairs of one token of each that share bytes;
    * ``count_sum``: over these links, how many links of all texts join the same two ids;
    * ``n_best``: links for which no pair with the same second id has more.

    NULL and empty texts have no tokens, nor have texts with U+2581, which the second
    tokenizer can't tell from a space. Repeated rows and ids stay, each counted.

    Texts of over ``range_bytes`` are cut into ranges of that size, which are shared out
    among all tasks. Pair counts are sent to the tasks, at most about ``pairs_at_once`` at
    a time; with more pairs, the texts are gone through again for each lot.
    """
    spark = df.sparkSession
    key_type = df.schema[id_column].dataType
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    usable = F.coalesce(F.col("text") != "", F.lit(False)) & ~F.contains(F.col("text"), F.lit(SPACE))
    rows = rows.withColumn("text", F.when(usable, F.col("text")))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    whole = rows.where(~is_long).select("row", "id", F.lit(0).alias("range"), "text", F.lit(0).alias("skip"), F.lit(0).alias("stop"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for at, (text, skip, stop) in enumerate(byte_ranges(row["text"], range_bytes)):
                    yield pa.RecordBatch.from_pylist([{**row, "range": at, "text": text, "skip": skip, "stop": stop}], whole_arrow)

    whole_arrow = to_arrow_schema(whole.schema)
    ranges = rows.where(is_long).mapInArrow(cut, whole.schema).repartition("row", "range")
    pieces_of_text = whole.unionAll(ranges)

    ranks = byte_level_ranks(byte_level)
    counting = spark.sparkContext.broadcast(Aligner(ranks, pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: Counter[str] = Counter()
        for batch in chain(batches, [None]):
            for row in batch.select(["text", "skip"]).to_pylist() if batch else ():
                # A cut part counts in the range where it begins.
                parts.update(parts_of(row["text"])[row["skip"] > 0 :])
                if len(parts) > 400_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, counting.value.count_pairs(parts))), ["pair", "links"])
                    parts.clear()
        yield pa.RecordBatch.from_arrays(list(map(pa.array, counting.value.count_pairs(parts))), ["pair", "links"])

    counted = pieces_of_text.mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    most = F.max("links").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << SHIFT) - 1)))
    counted = counted.select("pair", "links", (F.col("links") == most).alias("best")).checkpoint()
    lots = max(1, -(-counted.count() // pairs_at_once))

    fragment_type = T.StructType.fromDDL(FRAGMENT.format(id="int"))
    fragment_type["id"].dataType = key_type
    fragment_arrow = to_arrow_schema(fragment_type)
    levels = 0
    longest = rows.where(is_long).agg(F.max(F.octet_length("text"))).first()[0] or 0
    while range_bytes * JOINED**levels <= longest:
        levels += 1

    def aligned(lot: int) -> DataFrame:
        some = counted.where(F.pmod(F.xxhash64("pair"), F.lit(lots)) == lot).orderBy("pair").toArrow()
        counts = tuple(some[name].to_numpy() for name in ("pair", "links", "best"))
        shared = spark.sparkContext.broadcast(Aligner(ranks, pieces, counts))

        def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = shared.value
            for batch in batches:
                for start in range(0, len(batch), 200):
                    some = batch.slice(start, 200).to_pylist()
                    texts = [parts_of(r["text"]) for r in some]
                    aligner.remember_parts(set().union(*texts))
                    found = [aligner.fragment(parts, r["skip"], r["stop"]) for r, parts in zip(some, texts, strict=True)]
                    yield as_batch([(r["row"], r["id"], r["range"], f) for r, f in zip(some, found, strict=True)], fragment_arrow)

        def join(neighbours: pa.Table) -> pa.Table:
            rows = sorted(neighbours.to_pylist(), key=lambda r: r["range"])
            found = [
                Fragment((r["head_a"], r["head_b"]), r["groups"], np.array([r[name] for name in NUMBERS]), (r["tail_a"], r["tail_b"]))
                for r in rows
            ]
            one = (rows[0]["row"], rows[0]["id"], rows[0]["range"] // JOINED, reduce(shared.value.join, found))
            return pa.Table.from_batches([as_batch([one], fragment_arrow)])

        long = ranges.mapInArrow(fragments, fragment_type)
        for _ in range(levels):
            long = long.groupBy("row", F.floor(F.col("range") / JOINED)).applyInArrow(join, fragment_type)
        return whole.mapInArrow(fragments, fragment_type).unionAll(long)

    found = aligned(0)
    if lots > 1:
        found = reduce(DataFrame.unionAll, [found, *map(aligned, range(1, lots))])
        same = [F.first(name).alias(name) for name in ("id", "groups", "n_a", "n_b", "n_groups")]
        found = found.groupBy("row").agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    n_links = (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links")
    return found.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", "groups")
