"""Learned and matched selections: toxicity, personal data, benchmark items; and the tokenizer's round trip."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken

from tidemark.llm.boosting import Examples, fit_boosted_trees
from tidemark.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, decode_tokens, encode_and_decode, encode_texts, read_ranks
from tidemark.llm.decontamination import find_benchmark_items
from tidemark.llm.personal_data import KINDS, find_personal_data, learn_selector, passes_luhn, redact, strict_spans
from tidemark.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity


def test_lexicon_on_held_out_texts(spark):
    # The insults are made up for the test.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [rng.choice("abcdefgh") * 2 + rng.choice("iou") + str(rng.choice("klmn")) for _ in range(rng.randrange(5, 60))]
        if i % 4 == 0:
            words.insert(2, rng.choice(["grumblord", "gr0mblord", "snotwick"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = score_toxicity(docs.where("doc_id >= 400"), lexicon).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)


def test_lexicon_entries_and_exceptions(spark):
    lexicon = Lexicon({"ass": 2.0}, ["assembl"])
    assert fold("А55!") == " ass  "
    assert [lexicon.measure(t)[0] for t in ("an ASS", "a55es", "assembly", "class", "", None)] == [2, 2, 0, 0, 0, 0]
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert learn_lexicon(spark.createDataFrame([(1, "a")], "doc_id long, text string"), none).weights == {}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    found = []
    for place, kind in enumerate(KINDS):
        for match in re.finditer(PATTERNS[kind], text):
            digits = [int(c) for c in match[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if right:
                found.append((match.start(), place, match.end()))
    return sorted(found)


def test_strict_spans_match_the_patterns():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice("0123456789..@@ab-+ ()12é") for _ in range(60))
        assert strict_spans(text) == plain_search(text)
    strict_spans("9" * 200_000 + "a" * 200_000 + "@" * 1000)


def test_looser_notations_are_learned(spark):
    # Addresses and numbers are made up for the test.
    rng = random.Random(2)
    rows = [(None,), ("",)]
    for i in range(800):
        ip = ".".join(str(rng.randrange(256)) for _ in range(4))
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        rows.append((f"words {ip} and {phone} or v{i}.1 of 20{i:03d} x{rng.randrange(10**11)}y",))
    docs = spark.createDataFrame(rows, "text string")
    selector = learn_selector(docs)
    new = spark.createDataFrame([("call (171) 555-2028 or ask 10[.]2[.]3[.]4 now",), (None,)], "text string")
    found = find_personal_data(new, selector).collect()
    assert [s.kind for s in found[0].personal] == ["phone", "ip"]
    assert (found[0].strict, found[1].personal) == ([], [])
    assert [r.text for r in redact(new, selector).collect()] == ["call [phone] or ask [ip] now", None]


def test_numbers_next_to_others_are_hidden(spark):
    # Addresses and numbers are made up for the test.
    rng = random.Random(8)

    def card():
        digits = f"{rng.randrange(10**14, 10**15)}"
        return next(digits + c for c in "0123456789" if passes_luhn(digits + c))

    def phone():
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    rows = [(f"words {card()} and {phone()} or v{i}.1 of 20{i:03d} x{rng.randrange(10**11)}y or {rng.randrange(10**15, 10**16)}",) for i in range(800)]
    selector = learn_selector(spark.createDataFrame(rows, "text string"))
    new = [f"pay {card()} {card()} now", f"call {phone()} 190.137.223.204 now", "pay " + " ".join(card() for _ in range(6)) + " now"]
    cleaned = redact(spark.createDataFrame([(t,) for t in new], "text string"), selector).collect()
    assert [r.text for r in cleaned] == ["pay [card] [card] now", "call [phone] [ip] now", "pay" + " [card]" * 6 + " now"]


def test_trees_learn_from_every_example(spark):
    # 60,000 examples of two features; 30 rare ones decide what the second feature means.
    def block(bins, label, weight):
        return Examples(np.full((1, 2), bins, np.uint8), np.array([label]), np.array([weight]))

    blocks = [block((0, 0), 0.0, 29_970.0), block((1, 0), 1.0, 30_000.0), block((0, 1), 1.0, 30.0)]
    model = fit_boosted_trees(spark.sparkContext.parallelize(blocks, 3)).with_limits([np.array([5.0]), np.array([7.0])])
    assert (model.probability(np.array([[5.0, 7.0], [6.0, 7.0], [5.0, 8.0]])) > 0.5).tolist() == [False, True, True]


def test_benchmark_items_in_documents(spark):
    rng = random.Random(4)
    words = [a + b for a in "bcdfghklmn" for b in ("ame", "ilo", "oru", "ust")]
    items = [" ".join(rng.choice(words) for _ in range(rng.randrange(14, 60))) for _ in range(20)]
    fill = [" ".join(rng.choice(words) for _ in range(100)) for _ in range(60)]
    docs = [f"{f}\n{items[i].upper()}!! {f}" if i < 20 else f for i, f in enumerate(fill)] + [None, "", "short"]
    found = find_benchmark_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"),
        spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id int, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(i, i, 100) for i in range(20)}


def best_windows(documents, items, similarity=0.75):
    """Every window of every document compared with every item."""

    def shingles(words):
        return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}

    def letters(shingles):
        return sum(map(len, shingles))

    best = {}
    for d, text in enumerate(documents):
        words = text.split()
        for i, item in enumerate(items):
            length, own = len(item.split()), shingles(item.split())
            for start in range(len(words) - 4):
                window = shingles(words[start : start + length])
                alike = letters(window & own) / letters(window | own)
                if alike >= similarity:
                    best[d, i] = max(best.get((d, i), (0, 0)), (alike, -start))
    return {(d, i, -start, alike) for (d, i), (alike, start) in best.items()}


def test_edited_benchmark_items_equal_all_windows(spark):
    rng = random.Random(7)
    words = [a + b for a in "bcdfghklmn" for b in ("ame", "ilo", "orumo", "u")]
    items, docs = [[rng.choice(words) for _ in range(rng.randrange(15, 60))] for _ in range(60)], []
    for n, item in enumerate(items):
        edited, at = list(item), rng.randrange(len(item))
        edited[at : at + (n % 3 > 0)] = ["changed"] * (n % 3 < 2)
        docs.append(" ".join([*rng.choices(words, k=n % 7), *edited, *rng.choices(words, k=n % 11)]))
    items = [" ".join(item) for item in items]
    found = find_benchmark_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id int, text string"),
    ).collect()
    expected = best_windows(docs, items)
    assert len(expected) > 30
    assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in found} == expected


def test_benchmark_items_of_five_words(spark):
    docs = [" ".join(["filler"] * start + ["one", "two", "three", "four", "five", "end"]) for start in range(6)]
    found = find_benchmark_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"),
        spark.createDataFrame([(0, "one two three four five")], "item_id int, text string"),
    ).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(i, i) for i in range(6)]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_tokens_equal_plain_merging(spark, encoder):
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(6)
    texts = ["", " ", "a" * 3000, " " * 400, "<|endoftext|>", "ab" * 500]
    texts += ["".join(rng.choice("etaoin shrdlu\n\té漢😀1.") for _ in range(150)) for _ in range(500)]
    rows = spark.createDataFrame([(t, "x") for t in [*texts, None]], "text string, decoded string")
    done = decode_tokens(encode_texts(rows, encoder), encoder).collect()
    together = encode_and_decode(rows, encoder).select(*done[0].__fields__).collect()
    assert together == done
    for text, row in zip([*texts, ""], done, strict=True):
        ids = known.encode_ordinary(text)
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.n_tokens, bytes(row.decoded)) == (len(ids), text.encode())


def test_frequent_pieces_stay_when_the_memory_is_full():
    encoder, asked = BytePairEncoder({bytes([i]): i for i in range(256)}, remember=5), []
    encode = encoder.pieces.encode
    encoder.pieces.encode = lambda piece: asked.append(piece) or encode(piece)
    for i in range(40):
        assert encoder.encode(f"often {i}") == b"".join(c.to_bytes(4, "little") for c in f"often {i}".encode())
    assert asked.count(b"often") == 1
    assert len(encoder.pieces) + len(encoder.pieces.before) <= 14
