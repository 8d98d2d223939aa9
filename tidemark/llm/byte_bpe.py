"""Byte-level BPE: texts to token ids and back, exactly as repeated merging gives them.

Within a piece of text, a sequence of tokens is the merged one if and only if
every two neighbours, merged on their own, stay as they are. The encoder finds
all tokens in a piece at once with an Aho-Corasick automaton, takes the longest
at each place, and steps back where neighbours don't go together. Which do is
worked out once per pair, so time grows with the piece's length only.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Up to so many bytes, merging pair by pair is faster than looking for all tokens in a piece.
SHORT_PIECE = 24


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file with one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in lines if line.strip()}


class _Pieces(dict):
    """Packed ids of pieces of text, worked out when first asked for; long pieces are not kept."""

    def __init__(self, encode: Callable[[bytes], list[int]], longest: int = 64):
        super().__init__()
        self.encode, self.longest = encode, longest
        self.before: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            ids = array("I", self.encode(piece.encode())).tobytes()
        if len(piece) <= self.longest:
            self[piece] = ids
        return ids

    def start_anew(self) -> None:
        """Forget the pieces that were not asked for since the last time."""
        self.before = self.copy()
        self.clear()


class BytePairEncoder:
    """Encodes texts with a vocabulary; ``remember`` bounds its memories of pairs and of pieces.

    When the memory of pieces is full, the pieces in it are kept until it is full again.
    Only the vocabulary is sent to other processes. There the memories start empty
    and last as long as the process keeps the encoder.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remember: int = 150_000):
        self.ranks, self.pattern, self.remember = ranks, pattern, remember
        self.split = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.edges: dict[int, list[tuple[bytes, int, float]]] = {}
        self.pairs: dict[int, bool] = {}
        self.pieces = _Pieces(self.piece)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def __reduce__(self):
        return BytePairEncoder, (self.ranks, self.pattern, self.remember)

    def merged(self, data: bytes, parts_left: int = 1) -> list[int]:
        """Ids of a short byte string by merging the pair of lowest rank, until ``parts_left`` parts or no pair is left."""
        rank_of, none = self.ranks.get, float("inf")
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i : i + 2], none) for i in range(len(data) - 1)]
        while len(parts) > parts_left and (lowest := min(ranks)) != none:
            i = ranks.index(lowest)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], none)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], none)
        return [self.ranks[p] for p in parts]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, float]]:
        """What stands at one side (0: left, 1: right) of a token while it is merged together.

        From single byte to whole token: the part's bytes, the rank whose merge
        makes it, and the rank whose merge uses it up. Empty if merging the
        token's bytes doesn't give the token.
        """
        key = 2 * token + side
        if key not in self.edges:
            parts, used, part = [], float("inf"), token
            if self.merged(self.bytes_of[token]) == [token]:
                while True:
                    data = self.bytes_of[part]
                    parts.append((data, part if len(data) > 1 else -1, used))
                    if len(data) == 1:
                        break
                    part, used = self.merged(data, 2)[-side], part
            self.edges[key] = parts[::-1]
        return self.edges[key]

    def compatible(self, left: int, token: int) -> bool:
        """Whether merging leaves ``left`` and ``token`` as neighbours.

        It doesn't if a part at the end of ``left`` and one at the start of ``token``
        merge before either is used up. Of equal pairs the leftmost merges first.
        """
        ends, starts = self.edge(left, 1), self.edge(token, 0)
        for a, made_a, used_a in ends:
            for b, made_b, used_b in starts:
                rank = self.ranks.get(a + b)
                if rank is not None and (when := max(rank, made_a, made_b)) < used_a and when <= used_b:
                    return False
        return bool(ends and starts)

    def piece(self, data: bytes) -> list[int]:
        """Ids of one piece of text."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) <= SHORT_PIECE:
            return self.merged(data)
        if len(self.pairs) >= self.remember:
            self.pairs.clear()
        pairs, lengths = self.pairs, self.lengths
        options: list[list[int]] = [[] for _ in data]
        for end, token in self.automaton.iter(data.decode("latin-1")):
            options[end - lengths[token] + 1].append(token)  # the longest comes last
        path, at, size = [], 0, len(data)
        while at < size:
            choices = options[at]
            while choices:
                token = choices.pop()
                if path:
                    pair = path[-1] << 32 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.compatible(path[-1], token)
                else:
                    fits = bool(self.edge(token, 0))
                if fits:
                    path.append(token)
                    at += lengths[token]
                    break
            else:
                at -= lengths[path.pop()]
        return path

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) >= self.remember:
            self.pieces.start_anew()
        return b"".join(map(self.pieces.__getitem__, self.split(text)))


def encode_texts(df: DataFrame, encoder: BytePairEncoder, text_column: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` and ``n_tokens``; columns of those names are replaced.

    ``token_ids`` is binary: the ids as little-endian unsigned 32-bit integers. NULL
    counts as an empty text, which has no tokens. Special tokens are ordinary text.
    """
    shared = df.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shared.value.encode(text or "") for text in batch.to_pylist()], pa.binary())

    encoded = df.withColumn("token_ids", encode(text_column))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_tokens(df: DataFrame, encoder: BytePairEncoder, ids_column: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``, the bytes that the ids stand for; NULL ids have none."""
    shared = df.sparkSession.sparkContext.broadcast(encoder.bytes_of)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in ids.to_pylist()], pa.binary())

    return df.withColumn("decoded", decode(ids_column))


def encode_and_decode(df: DataFrame, encoder: BytePairEncoder, text_column: str = "text") -> DataFrame:
    """``df`` with the columns of ``encode_texts`` and ``decode_tokens``, made by one Python process a task."""
    shared = df.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("token_ids binary, decoded binary")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, token = shared.value.encode, shared.value.bytes_of.__getitem__
        for batch in texts:
            ids = [encode(text.as_py() or "") for text in batch]
            decoded = [b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["token_ids", "decoded"])

    done = df.withColumn("decoded", both(text_column))
    done = done.withColumns({"token_ids": F.col("decoded.token_ids"), "decoded": F.col("decoded.decoded")})
    return done.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
