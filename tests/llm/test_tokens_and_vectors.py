"""Token counts, token alignment and hard negatives against plain versions, on made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import mine_hard_negatives
from tidemark.llm.piece_counts import PieceCounter, count_tokens
from tidemark.llm.queries import BYTE_LEVEL_TOKENIZER, PIECE_MODEL, tokenizer_file
from tidemark.llm.token_alignment import align_tokens

TEXTS = "row long, text string, n_tokens string, id int, links int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "   ", "a", "x ", "x  y", "\n a", "a\n b c\n\n  d\t e", "a▁b ▁", "<s> <|endoftext|> <0x41>", "\0 b", "😀é ｆ" * 30]
    long = ["b" * 3000, " " * 700 + "the", "日本語のテキスト" * 60, "one two\nthree " * 400]
    made = ["".join(rng.choice("aeiou thn st\n .é1") for _ in range(rng.randrange(1, 700))) for _ in range(80)]
    return [*odd, *long, *made, *made[:5]]


def with_clashes(spark, texts):
    """Texts with columns named like the operators' own ones."""
    return spark.createDataFrame([(i, text, "n", 1, 2) for i, text in enumerate(texts)], TEXTS)


def test_token_counts_match_the_library(spark, texts):
    model = tokenizer_file(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for longest in (200, 3):
        found = count_tokens(with_clashes(spark, texts), PieceCounter(model, remember=50, longest=longest), rows=7)
        assert {r.row: r.n_tokens for r in found.collect()} == {i: len(library.encode(text or "")) for i, text in enumerate(texts)}


def plain_alignment(texts):
    """Both libraries' tokens of each whole text, lined up one by one."""
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_TOKENIZER))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(PIECE_MODEL))
    linked, links, rows = [], Counter(), []
    for text in texts:
        pairs, groups = [], []
        if text and "▁" not in text:
            a = byte_level.encode(f" {text}", add_special_tokens=False).ids
            b = pieces.encode(text)
            ends_a = list(accumulate(len(byte_level.id_to_token(i)) for i in a))
            ends_b = list(accumulate(1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b))
            i = j = first_i = first_j = 0
            while i < len(a):
                pairs.append((a[i], b[j]))
                end_a, end_b = ends_a[i], ends_b[j]
                i, j = i + (end_a <= end_b), j + (end_b <= end_a)
                if end_a == end_b:
                    groups.append(",".join(map(str, a[first_i:i])) + "|" + ",".join(map(str, b[first_j:j])))
                    first_i, first_j = i, j
            rows.append((len(a), len(b), len(groups), ";".join(groups)))
        else:
            rows.append((0, 0, 0, ""))
        linked.append(pairs)
        links.update(pairs)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, n_groups, len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs), groups)
        for (n_a, n_b, n_groups, groups), pairs in zip(rows, linked, strict=True)
    ]


@pytest.mark.parametrize(("range_bytes", "pairs_at_once"), [(1 << 16, 1 << 20), (90, 1 << 20), (1000, 150)])
def test_alignment_matches_whole_texts(spark, texts, range_bytes, pairs_at_once):
    files = tokenizer_file(BYTE_LEVEL_TOKENIZER).decode(), tokenizer_file(PIECE_MODEL)
    found = align_tokens(with_clashes(spark, texts), *files, id_column="row", range_bytes=range_bytes, pairs_at_once=pairs_at_once)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == dict(enumerate(plain_alignment(texts)))


def plain_negatives(rows, scale=256):
    """Hard negatives of every fifth id by scoring all pairs."""
    usable = [
        (i, label, [math.floor(scale * x) for x in vector])
        for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for i, label, vector in usable:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), j, l) for j, l, other in usable if j != i)
        for minus, j, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, k) for n, k, l in scored if l != label and -50 * minus <= -100 * n <= -95 * minus]
            found += [(i, j, rank, k, -minus, -n) for rank, (n, k) in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 9])
def test_hard_negatives_match_all_pairs(spark, block):
    rng = random.Random(11)
    rows = [(i, rng.choice([1, 1, 2, 3]), [rng.gauss(0.2, 0.4) for _ in range(11)]) for i in range(300)]
    rows += [(i + 300, 1, rows[i][2]) for i in range(20)]  # ties
    rows += [(1000, 2, [3e5] * 11), (1001, 1, [2e5] * 11), (1003, 1, [0.5, 0.5]), (1005, 1, [])]
    rows += [(None, 1, [0.1] * 11), (1010, None, [0.1] * 11), (1015, 1, None), (1020, 1, [None] * 11), (1025, 1, [math.nan] * 11), (1030, 1, [math.inf] * 11)]
    df = spark.createDataFrame([(*row, 1, "s") for row in rows], "vec_id long, label int, embedding array<double>, id int, score string")
    found = mine_hard_negatives(df, F.col("id") % 5 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_empty_tables(spark, texts):
    none = with_clashes(spark, texts).where("false")
    model = tokenizer_file(PIECE_MODEL)
    assert count_tokens(none, PieceCounter(model)).count() == 0
    assert align_tokens(none, tokenizer_file(BYTE_LEVEL_TOKENIZER).decode(), model, id_column="row").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(vectors, F.col("id") % 5 == 0).count() == 0
