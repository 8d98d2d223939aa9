"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters and digits read as the
letters they stand for, everything else as word breaks. Lexicon entries are
beginnings of words. An Aho-Corasick automaton finds them all in one pass, the
longest entry at a place counts, and exception phrases are entries that weigh
nothing. The weight found, set against the text's length, gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOK_ALIKES = ("авекмнорстухѕіјԁԛԝαβεικνορτυχ", "abekmhopctyxsijdqwabeiknoptux")
#: Digits and signs written in place of letters, and the letters.
SUBSTITUTES = ("0134578@", "oieastba")


class _Folding(dict):
    """Character table for ``str.translate``: folds letters, turns the rest into spaces."""

    def __init__(self) -> None:
        super().__init__(str.maketrans("".join((LOOK_ALIKES[0], SUBSTITUTES[0])), "".join((LOOK_ALIKES[1], SUBSTITUTES[1]))))

    def __missing__(self, code: int) -> str:
        character = chr(code)
        value = self[code] = character if character.isalpha() else " "
        return value


FOLDING = _Folding()


def fold(text: str | None) -> str:
    return f" {(text or '').lower().translate(FOLDING)} "


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases to pass over, and how weight and length make a score.

    ``scale`` holds the intercept and the factors of the logarithms of weight and length.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, float, float] = (-4.0, 4.0, -0.5)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for entry, weight in {**self.weights, **dict.fromkeys(self.exceptions, 0.0)}.items():
            self.automaton.add_word(f" {entry}", (len(entry), weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.scale)

    def measure(self, text: str | None) -> tuple[float, int]:
        """Total weight of the entries in a text, and its length in words."""
        folded = fold(text)
        found: dict[int, tuple[int, float]] = {}
        if len(self.automaton):
            for end, entry in self.automaton.iter(folded):
                start = end - entry[0]
                found[start] = max(found.get(start, (0, 0.0)), entry)
        return sum(weight for _, weight in found.values()), len(folded.split())

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of total weight and length."""
        base, by_weight, by_length = self.scale
        heat = np.log1p(np.maximum(measures[:, 0], 0))
        return 1 / (1 + np.exp(-(base + by_weight * heat + by_length * np.log1p(measures[:, 1]) * (heat > 0))))


def count_beginnings(labelled: DataFrame, lengths: range) -> DataFrame:
    """``(entry, toxic, clean)``: in how many texts of either label a word starts that way."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = {w for w in fold(text).split() if len(w) >= lengths.start}
                seen[toxic].update({w[:n] for n in lengths for w in words} | {f"{w} " for w in words})
            entries = list(seen[0] | seen[1])
            counts = [pa.array([seen[toxic][e] for e in entries], pa.int64()) for toxic in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *counts], ["entry", "toxic", "clean"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "entry string, toxic long, clean long")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", sample: int = 10_000, entries: int = 5_000
) -> Lexicon:
    """Learn a lexicon from documents with 0/1 labels.

    Fits on at most ``sample`` labelled documents, picked by the hash of their id,
    each different text once. An entry must be so much more frequent in toxic texts
    that chance would not bring up one such entry among all that were counted; at
    most ``entries`` are kept. Words that start with an entry but occur in clean
    texts only become exceptions. With no toxic example the lexicon is empty and
    every score is low. Rows without id or label are ignored.
    """
    picked = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .where("id is not null and toxic in (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col("text")).where("text is not null")
    labelled = texts.join(F.broadcast(picked), "id").dropDuplicates(["text"]).select("text", "toxic").checkpoint()
    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    counts = count_beginnings(labelled, range(3, 8)).checkpoint()
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)

    def surprise(seen: F.Column, expected: F.Column) -> F.Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    excess = 2 * (surprise(F.col("toxic"), share * toxic) + surprise(F.col("clean"), share * clean))
    found = (
        counts.where(F.col("toxic") / toxic > 4 * F.col("clean") / clean)
        .withColumn("excess", excess)
        .where(F.col("excess") > 2 * np.log(max(2, counts.count())))
        .orderBy(F.desc("excess"), "entry")
        .limit(entries)
        .toPandas()
    )
    odds = np.log((found["toxic"] + 0.5) / (toxic + 1)) - np.log((found["clean"] + 0.5) / (clean + 1))
    weights = dict(zip(found["entry"], odds.tolist(), strict=True))
    stems = labelled.sparkSession.createDataFrame([(e,) for e in weights if e[-1] != " "] or [("",)], "stem string")
    innocent = counts.where("toxic = 0 and clean > 2 and entry like '% '").join(F.broadcast(stems), F.expr("startswith(entry, stem) and stem <> ''"))
    exceptions = [r["entry"] for r in innocent.groupBy("entry").agg(F.max("clean").alias("n")).orderBy(F.desc("n"), "entry").limit(entries).collect()]
    lexicon = Lexicon(weights, exceptions)
    measured = measure_texts(labelled, lexicon).select("measured.weight", "measured.words", "toxic").toPandas().to_numpy(float)
    lexicon.scale = fit_scale(measured[:, :2], measured[:, 2])
    return lexicon


def fit_scale(measures: np.ndarray, toxic: np.ndarray, penalty: float = 0.05) -> tuple[float, float, float]:
    """Logistic regression of the label on the logarithms of weight and length."""
    heat = np.log1p(np.maximum(measures[:, 0], 0))
    x = np.column_stack([np.ones(len(heat)), heat, np.log1p(measures[:, 1]) * (heat > 0)])
    factors = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ factors))
        gradient = x.T @ (toxic - p) - penalty * factors
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(3)
        factors += np.linalg.solve(curve, gradient)
    return tuple(factors.tolist())


def measure_texts(df: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """``df`` with a struct ``measured``: the ``weight`` of entries, the length in ``words`` and the ``score``."""
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("weight double, words long, score double")
    def measure(texts: pa.Array) -> pa.Array:
        found = np.array([shared.value.measure(text) for text in texts.to_pylist()], float).reshape(-1, 2)
        columns = [found[:, 0], found[:, 1].astype(np.int64), shared.value.scores(found)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["weight", "words", "score"])

    return df.withColumn("measured", measure(text_column))


def score_toxicity(df: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """``df`` with ``score`` from 0 to 1 and ``measured``, what it rests on; columns of those names are replaced.

    NULL and empty texts score like texts without entries.
    """
    return measure_texts(df, lexicon, text_column).withColumn("score", F.col("measured.score"))
