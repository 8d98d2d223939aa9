"""Token counts of texts under a SentencePiece BPE model, without making the tokens.

The model merges the neighbouring symbols whose joint piece scores highest, the
leftmost first. No piece reaches across a space that follows another character, so
texts are cut there and every distinct part is counted once. The parts of a batch
lie end to end in one array of symbols; each step merges the best pair of every
part at once, until no pair is left, and the symbols that survive are counted.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The space that SentencePiece writes into its pieces.
SPACE = "▁"
#: A space after another character; what follows it is merged on its own.
PART_START = re.compile("[ ▁](?<=[^ ▁].)")


def parts_of(text: str) -> list[str]:
    """The parts of a text that merge on their own, each without the space before it."""
    if "  " in text or SPACE in text or text.startswith(" "):
        return PART_START.split(text)
    return text.split(" ")


class PieceCounter:
    """Counts the tokens of texts with the model whose file content is ``model``.

    The model must split nothing but spaces, normalise nothing and fall back to
    bytes, as those of the Llama family do. Up to ``remember`` parts of texts are
    remembered between batches; parts of over ``longest`` characters are merged one
    by one, in time that grows with their length only.
    """

    def __init__(self, model: bytes, remember: int = 200_000, longest: int = 200):
        self.model, self.remember, self.longest = model, remember, longest
        self.counts: dict[str, int] = {}
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ordinary = [
            i for i in range(pieces.get_piece_size())
            if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))
        ]
        names = [pieces.id_to_piece(i) for i in ordinary]
        if any(PART_START.search(name) for name in names):
            raise ValueError("the model has pieces of several words")
        # Equal scores share a rank: the leftmost of such pairs is merged first.
        scores = np.array([pieces.get_score(i) for i in ordinary])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.ids = {name: i for i, name in enumerate(names)}
        for char in sorted(set("".join(names)) - set(names)):
            self.ids[char] = len(self.ids)
        # A symbol that is no piece, like any unknown character, becomes one token a byte.
        self.tokens = np.array([1 if i < len(names) else len(s.encode()) for s, i in self.ids.items()])
        self.pairs = {
            self.ids[name[:at]] << 32 | self.ids[name[at:]]: i
            for i, name in enumerate(names)
            for at in range(1, len(name))
            if name[:at] in self.ids and name[at:] in self.ids
        }
        self.keys = np.array(sorted(self.pairs))
        self.merged = np.array([self.pairs[key] for key in self.keys.tolist()])
        self.piece_ranks, self.ranks = ranks, ranks[self.merged]
        self.none = int(ranks.max()) + 1

    def __reduce__(self):
        return PieceCounter, (self.model, self.remember, self.longest)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joint symbol of each pair; pairs that don't merge have rank ``none``."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none), self.merged[at]

    def merge_together(self, parts: list[str]) -> np.ndarray:
        """Number of tokens of each part, all merged in step."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        chars, places = np.unique(np.frombuffer("".join(parts).encode("utf-32-le"), "<u4"), return_inverse=True)
        known = np.array([self.ids.get(chr(c), -1) for c in chars.tolist()])
        weight = np.array([self.tokens[i] if i >= 0 else len(chr(c).encode()) for c, i in zip(chars.tolist(), known.tolist(), strict=True)])
        symbols, part = known[places], np.repeat(np.arange(len(parts)), sizes)
        tokens = np.bincount(part, weight[places], len(parts)).astype(np.int64)

        # ranks[i] belongs to symbols i and i + 1; the last symbol of a part has no pair.
        ranks, joint = self.look_up(symbols, np.append(symbols[1:], -1))
        ranks[np.append(part[1:] != part[:-1], True)] = self.none
        while len(symbols):
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.minimum.reduceat(ranks * len(ranks) + np.arange(len(ranks)), starts)
            at = best[best < self.none * len(ranks)] % len(ranks)
            tokens[part[at]] += 1 - self.tokens[symbols[at]] - self.tokens[symbols[at + 1]]
            symbols[at] = joint[at]
            # Parts without a pair are done; merged symbols go.
            keep = np.repeat(best < self.none * len(ranks), np.diff(np.append(starts, len(part))))
            keep[at + 1] = False
            ranks[at] = ranks[at + 1]
            place = np.cumsum(keep) - 1
            at = place[at]
            symbols, part, ranks, joint = symbols[keep], part[keep], ranks[keep], joint[keep]
            # Only the pairs before and after a merged symbol have changed.
            last = np.append(part[1:] != part[:-1], True)
            changed = np.concatenate([at[~last[at]], at[(at > 0) & ~last[at - 1]] - 1])
            ranks[at[last[at]]] = self.none
            ranks[changed], joint[changed] = self.look_up(symbols[changed], symbols[changed + 1])
        return tokens

    def merge_alone(self, part: str) -> int:
        """Number of tokens of one long part, its pairs kept in a queue."""
        symbols = [self.ids.get(c, -1) for c in part]
        tokens = sum(int(self.tokens[i]) if i >= 0 else len(c.encode()) for c, i in zip(part, symbols, strict=True))
        before, after = list(range(-1, len(part) - 1)), [*range(1, len(part)), -1]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(at: int) -> None:
            left, right = symbols[at], symbols[after[at]]
            joint = self.pairs.get(left << 32 | right) if left >= 0 and right >= 0 else None
            if joint is not None:
                heapq.heappush(queue, (int(self.piece_ranks[joint]), at, joint, left, right))

        for at in range(len(part) - 1):
            offer(at)
        while queue:
            _, at, joint, left, right = heapq.heappop(queue)
            gone = after[at]
            if gone < 0 or symbols[at] != left or symbols[gone] != right:
                continue
            tokens += 1 - int(self.tokens[left]) - int(self.tokens[right])
            symbols[at], symbols[gone], after[at] = joint, -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
                offer(at)
            if before[at] >= 0:
                offer(before[at])
        return tokens

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; None and empty texts have none."""
        if len(self.counts) > self.remember:
            self.counts.clear()
        split = [parts_of(text) if text else [] for text in texts]
        counts = self.counts
        new = [part for part in set().union(*split) if part not in counts]
        short = [part for part in new if len(part) <= self.longest]
        for start in range(0, len(short), 50_000):
            some = short[start : start + 50_000]
            counts.update(zip(some, self.merge_together([SPACE + p.replace(" ", SPACE) for p in some]).tolist(), strict=True))
        for part in new:
            if len(part) > self.longest:
                counts[part] = self.merge_alone(SPACE + part.replace(" ", SPACE))
        return [sum(map(counts.__getitem__, parts)) for parts in split]


def count_tokens(df: DataFrame, counter: PieceCounter, text_column: str = "text", rows: int = 500) -> DataFrame:
    """``df`` with ``n_tokens``, the number of tokens of its texts; a column of that name is replaced.

    NULL and empty texts have no tokens. Texts are counted ``rows`` at a time. Strings
    that name special tokens are ordinary text. Repeated rows stay, each with its count.
    """
    shared = df.sparkSession.sparkContext.broadcast(counter)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[int] = []
            for start in range(0, len(batch), rows):
                found += shared.value.count(batch[start : start + rows].to_pylist())
            yield pa.array(found, pa.int64())

    return df.withColumn("n_tokens", count(text_column))
