"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find what is certain. Looser generators propose further,
overlapping spans, such as "name at host dot com", addresses with bracketed dots
phone numbers without a plus sign, or each part of a list of numbers that may be
one. Boosted trees judge these by format and surroundings. They learn from the
corpus itself: strict finds, also rewritten in the looser notations and in lists,
against wrong cuts of them and proposals that nothing strict confirms. For each
kind, a threshold calibrated on held-out texts selects what is added.
"""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees, Examples, fit_boosted_trees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]|[\[({ ](?:at|AT)[\])} ]")

AT = re.compile(r"(?:@| ?[\[({](?:at|AT|@)[\])}] ?| (?:at|AT) )(?=[A-Za-z0-9])")
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) )[A-Za-z0-9-]{1,63}){1,8}")
LOOSE_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?:\.| ?[\[({](?:\.|dot)[\])}] ?| ?[.,] ?)[0-9]{1,3}){3}(?![0-9])")
LOOSE_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().–-]{0,2}[0-9])++")
NUMBER_BEFORE = re.compile(r"(\+?)\(?([0-9]+)[ ().–-]{1,2}$")
NUMBER_AFTER = re.compile(r"[ ().–-]{1,2}(\+?)\(?([0-9]+)")
NUMBER_PART = re.compile(r"\+?\(?([0-9]++)")


def digits_of(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    own, doubled = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, own)) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns accept, leftmost first and without overlaps within a kind."""
    found: list[Span] = []
    after = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append((start, 0, domain.end()))
            after = domain.end()
        at = max(at + 1, after)
    for run in DOTTED.finditer(text):
        parts = list(re.finditer("[0-9]+", run[0])) if run[0].count(".") >= 3 else []
        for four in zip(*(parts[i::4] for i in range(4)), strict=False):
            if all(len(p := part[0].lstrip("0")) <= 3 and int(p or 0) <= 255 for part in four):
                found.append((run.start() + four[0].start(), 1, run.start() + four[3].end()))
    for match in CARD.finditer(text):
        if 12 <= len(digits := digits_of(match[0])) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(digits_of(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def number_cuts(text: str, start: int, end: int) -> Iterator[Span]:
    """Spans in a run of numbers that start and end at its separators and have the digits of a card or phone number."""
    parts = list(NUMBER_PART.finditer(text, start, end))
    for i, first in enumerate(parts):
        count = 0
        for last in parts[i : i + 19]:
            count += len(last[1])
            if count > 19:
                break
            yield from ((first.start(), kind, last.end()) for kind, low, high in ((2, 12, 19), (3, 9, 15)) if low <= count <= high)


def loose_spans(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found: list[Span] = []
    for sign in AT.finditer(text):
        name = re.search(r"[A-Za-z0-9._%+-]{1,64}$", text[max(0, sign.start() - 64) : sign.start()])
        domain = LOOSE_DOMAIN.match(text, sign.end())
        if name and domain:
            found.append((sign.start() - len(name[0]), 0, domain.end()))
    found += [(m.start(), 1, m.end()) for m in LOOSE_IP.finditer(text)]
    for match in LOOSE_NUMBER.finditer(text):
        found += number_cuts(text, match.start(), match.end())
    return sorted(found)


def describe(text: str, span: Span) -> list[float]:
    """Features of a proposed span: its kind, its format and its surroundings."""
    start, kind, end = span
    own, digits = text[start:end], digits_of(text[start:end])
    before, after = text[max(0, start - 12) : start], text[end : end + 12]
    groups = [len(g) for g in re.findall("[0-9]+", own)]
    next_to = [NUMBER_BEFORE.search(before), NUMBER_AFTER.match(after)]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(own), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        own.count(" "), own.count("."), own.count("-"), own.count("("), own.count("["), float("+" in own), float("@" in own),
        float(passes_luhn(digits)) if digits else 0.0,
        max((int(g) for g in re.findall("[0-9]{1,9}", own)), default=0) if kind == 1 else 0,
        len(re.split(r"[^A-Za-z]+", own)[-1]) if kind == 0 else 0,
        float(before[-1:].isalnum()), float(after[:1].isalnum()), float(before[-1:] in set("\"'=/_#")), float(after[:1] in set("\"'=/_%")),
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
        *(float(len(n[2])) if n else 0.0 for n in next_to), *(float(bool(n and n[1])) for n in next_to),
    ]


def rewritten(text: str, span: Span) -> tuple[str, Span] | None:
    """The text with a strict find in a looser notation, and the find's new span."""
    start, kind, end = span
    own = text[start:end]
    pick = (start + end) % 2
    new = {
        0: own.split("@")[0] + (" at ", "[at]")[pick] + own.split("@")[1].replace(".", (" dot ", "[dot]")[pick]) if kind == 0 else "",
        1: own.replace(".", ("[.]", " . ")[pick]),
        2: "-".join(re.findall(".{1,4}", digits_of(own))),
        3: own.lstrip("+") if pick else re.sub(r"^\+[0-9]+ ?(?=\()", "", own),
    }[kind]
    changed = text[:start] + new + text[end:]
    spans = [s for s in loose_spans(changed[max(0, start - 80) : start + len(new) + 80]) if s[1] == kind]
    shift = max(0, start - 80)
    near = [(s + shift, k, e + shift) for s, k, e in spans if s + shift < start + len(new) and e + shift > start]
    if kind >= 2:
        near = [s for s in near if digits_of(changed[s[0] : s[2]]) == digits_of(new)]
    return (changed, near[0]) if near else None


def listed(text: str, span: Span) -> tuple[str, Span]:
    """The text with another number right before or after the one in the span, a copy of it or an IP address, and the number's new span."""
    start, kind, end = span
    own, digits = text[start:end], digits_of(text[start:end])
    after, address = divmod(int(digits[-3:]) % 4, 2)
    other = ".".join(str(int(digits[i : i + 3]) % 256) for i in (0, 3, 6, 5)) if address else own
    if after:
        return f"{text[:end]} {other}{text[end:]}", span
    shift = len(other) + 1
    return f"{text[:start]}{other} {text[start:]}", (start + shift, kind, end + shift)


def wrong_cuts(text: str, span: Span) -> list[Span]:
    """Proposed numbers that overlap the right one but have other digits."""
    shift = max(0, span[0] - 80)
    near = [(s + shift, k, e + shift) for s, k, e in loose_spans(text[shift : span[2] + 80]) if k >= 2]
    return [s for s in near if overlaps(s, [span]) and digits_of(text[s[0] : s[2]]) != digits_of(text[span[0] : span[2]])]


def certain_alone(text: str, span: Span) -> bool:
    """Whether the strict patterns accept the span when nothing stands next to it."""
    start, kind, end = span
    return (0, kind, end - start) in strict_spans(text[start:end])


@dataclass
class Selector:
    """Decides which proposed spans are personal data."""

    model: BoostedTrees
    thresholds: list[float]

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Strict finds, and those together with the selected proposals that touch none of them."""
        if not text or not HINT.search(text):
            return [], []
        strict = strict_spans(text)
        taken = list(strict)
        proposed = [s for s in loose_spans(text) if not overlaps(s, strict)]
        if proposed:
            chances = self.model.probability(np.array([describe(text, s) for s in proposed], float))
            for chance, span in sorted(zip(chances.tolist(), proposed, strict=True), key=lambda x: (-x[0], x[1][0] - x[1][2], x[1])):
                if chance >= self.thresholds[span[1]] and not overlaps(span, taken[len(strict) :]):
                    taken.append(span)
        return strict, sorted(taken)


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[2] for start, _, end in others)


def examples(docs: DataFrame) -> DataFrame:
    """``(held_out, kind, personal, features)`` for strict finds, their looser forms and unconfirmed proposals."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                if not text or not HINT.search(text):
                    continue
                held_out = xxhash.xxh32_intdigest(text.encode()) % 4 == 0
                strict = strict_spans(text)
                for span in strict:
                    forms = [(text, span)]
                    if other := rewritten(text, span):
                        forms.append(other)
                    if span[1] >= 2:
                        forms += [listed(*form) for form in forms]
                        rows += [(held_out, s[1], 0, describe(form[0], s)) for form in forms for s in wrong_cuts(*form)]
                    rows += [(held_out, span[1], 1, describe(*form)) for form in forms]
                rows += [(held_out, s[1], 0, describe(text, s)) for s in loose_spans(text) if not overlaps(s, strict) and not certain_alone(text, s)]
            if rows:
                kinds = (pa.bool_(), pa.int32(), pa.int32(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["held_out", "kind", "personal", "features"])

    return docs.mapInArrow(collect, "held_out boolean, kind int, personal int, features array<double>")


def as_blocks(found: DataFrame, limits: list[np.ndarray]) -> RDD:
    """Counted examples in blocks: what to learn from, and the same for calibration, with its kinds.

    Learning passes over the blocks many times, so there are no more partitions than tasks run at once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                kind, personal, count, held_out = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("kind", "personal", "count", "held_out"))
                values = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
                bins = np.stack([np.searchsorted(tried, column) for tried, column in zip(limits, values.T, strict=True)], axis=1).astype(np.uint8)
                parts = [Examples(bins, personal.astype(float), count * part) for part in (~held_out, held_out)]
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((*parts, kind))], pa.binary())], ["block"])

    tasks = found.sparkSession.sparkContext.defaultParallelism
    return found.coalesce(tasks).mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row["block"]))


def learn_selector(df: DataFrame, text_column: str = "text", precision: float = 0.95) -> Selector:
    """Fit the trees on the examples from all texts; equal ones are counted and kept once.

    Each kind's threshold lies just under the last held-out example down to which
    ``precision`` of them are right, to a thousandth, at 0.5 or more; a kind without any
    adds nothing.
    """
    found = examples(df.select(F.col(text_column).alias("text"))).groupBy("held_out", "kind", "personal", "features").count().persist()
    features = len(describe("0", (0, 1, 1)))
    shares = [i / 16 for i in range(16)]
    tried = [F.percentile_approx(F.col("features")[i], shares).alias(str(i)) for i in range(features)]
    seen = found.agg(F.count_distinct("personal").alias("answers"), *tried).first()
    if seen["answers"] < 2:
        found.unpersist()
        return Selector(BoostedTrees(-10.0, []), [1.1] * len(KINDS))
    limits = [np.unique(seen[str(i)]) for i in range(features)]
    blocks = as_blocks(found, limits).persist()
    model = fit_boosted_trees(blocks.map(lambda block: block[0]))

    def tally(block: tuple[Examples, Examples, np.ndarray]) -> np.ndarray:
        _, held_out, kind = block
        place = kind * 1001 + (1000 * model.probability(held_out.bins)).astype(int)
        return np.array([np.bincount(place, held_out.weights * part, len(KINDS) * 1001) for part in (1.0, held_out.labels)])

    counts = blocks.map(tally).reduce(np.add).reshape(2, len(KINDS), 1001)
    blocks.unpersist()
    found.unpersist()
    thresholds = []
    for every, right in zip(*counts, strict=True):
        chances = np.flatnonzero(every)[::-1]
        good = np.flatnonzero(right[chances].cumsum() >= precision * every[chances].cumsum())
        lower = np.append(chances + 1, 0)
        thresholds.append(max(0.5, (chances[good[-1]] + lower[good[-1] + 1]) / 2000) if len(good) else 1.1)
    return Selector(model.with_limits(limits), thresholds)


def find_personal_data(df: DataFrame, selector: Selector, text_column: str = "text") -> DataFrame:
    """``df`` with ``strict`` and ``personal``, arrays of ``(start, kind, end)``; columns of those names are replaced.

    ``strict`` has the certain finds, ``personal`` these and the selected ones, both by
    start, then kind. Places count characters, the end is exclusive. NULL texts have none.
    """
    shared = df.sparkSession.sparkContext.broadcast(selector)
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    @F.arrow_udf("strict array<struct<start:long,kind:string,end:long>>, personal array<struct<start:long,kind:string,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [shared.value.spans(text) for text in texts.to_pylist()]
        named = [[[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in part] for part in row] for row in found]
        return pa.StructArray.from_arrays([pa.array([row[i] for row in named], pa.list_(span)) for i in range(2)], ["strict", "personal"])

    found = df.withColumn("personal", find(text_column))
    return found.withColumns({"strict": F.col("personal.strict"), "personal": F.col("personal.personal")})


def redact(df: DataFrame, selector: Selector, text_column: str = "text") -> DataFrame:
    """``df`` with every find in the text replaced by its kind in brackets, such as ``[email]``."""
    shared = df.sparkSession.sparkContext.broadcast(selector)

    def clean(text: str | None) -> str | None:
        spans, at, out = shared.value.spans(text)[1], 0, []
        for start, kind, end in spans:
            if end > at:
                out += [text[at : max(start, at)], f"[{KINDS[kind]}]"] if start >= at else []
                at = end
        return "".join(out) + text[at:] if spans else text

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([clean(text) for text in texts.to_pylist()], pa.string())

    return df.withColumn(text_column, cleaned(text_column))
