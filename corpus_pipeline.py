"""Prepare a text corpus for training: five stages, each working on what the one before kept.

``run`` writes every stage's result as Parquet under Spark's checkpoint folder and
reads it again for the next one. All stages but the last return documents in the
form they came in; the last one returns their tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import BytePairEncoder, encode_texts, read_ranks
from tidemark.llm.decontamination import find_benchmark_items
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.personal_data import learn_selector, redact
from tidemark.llm.queries import VOCABULARY, held_out, read_table
from tidemark.llm.toxicity import learn_lexicon, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a lexicon learned from the labels finds more likely clean than toxic."""
    lexicon = learn_lexicon(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(docs, lexicon).where("score < 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; those without words stay."""
    groups = near_duplicates(docs)
    extra = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows."""
    cleaned = redact(docs, learn_selector(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in place of their texts."""
    encoder = BytePairEncoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    return encode_texts(docs, encoder).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("personal data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
