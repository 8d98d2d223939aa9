"""The operators applied to whole tables in a folder of Parquet files.

Each function takes the session and the folder and returns one table. Long texts
that an operator makes are reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import BytePairEncoder, encode_and_decode, read_ranks
from tidemark.llm.decontamination import find_benchmark_items
from tidemark.llm.fingerprints import compare_with_successor
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.personal_data import KINDS, find_personal_data, learn_selector
from tidemark.llm.perspectives import rotate_perspectives
from tidemark.llm.piece_counts import PieceCounter, count_tokens
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.sharding import assign_shards
from tidemark.llm.token_alignment import align_tokens
from tidemark.llm.toxicity import learn_lexicon, score_toxicity

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Documents of more tokens than this don't fit into a model's context.
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> bytes:
    """Content of a tokenizer's file; their folder is named by ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """One document in five, by checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(True))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a half-edited copy of it, and compare them."""
    compared = compare_with_successor(read_table(spark, folder, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from the labels not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(documents, read_table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(documents, lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document: counts and digest of the certain finds, and all finds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, learn_selector(documents))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("strict")), 256).alias("base_sha256"), span_text(F.col("personal")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 40 shards by its id."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(sizes, "doc_id", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages of 20 words or more that occur earlier."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as tokens and decode them again; the vocabulary lies in ``TOKENIZER_DIR``."""
    encoder = BytePairEncoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    decoded = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), encoder)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and find those too long for a context."""
    counted = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), PieceCounter(tokenizer_file(PIECE_MODEL)))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Line up the tokens of two tokenizers in every document."""
    documents = read_table(spark, folder, "documents")
    aligned = align_tokens(documents, tokenizer_file(BYTE_LEVEL_TOKENIZER).decode(), tokenizer_file(PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
