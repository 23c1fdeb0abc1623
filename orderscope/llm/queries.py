"""One runnable query per corpus operator, over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    piece_codec,
    simhash_dedup,
    token_store,
    toxicity,
)
from orderscope.llm import personal_data as personal_data_spans
from orderscope.session import scratch_path

NEAR_SHINGLE_WORDS = 4
NEAR_MAX_BITS = 4
STORE_END_ID = 0
PACKING_END_ID = 1
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts equal but for white space."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.simhash_duplicates(_table(spark, folder, "documents"), NEAR_SHINGLE_WORDS, NEAR_MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    found = embedding_dedup.linked_vectors(_table(spark, folder, "embeddings"), threshold=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in a token store of the corpus, and their checksum."""
    path = scratch_path(spark, "token-store")
    tokenizer = _tokenizer("byte_bpe_50k.json")
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer, STORE_END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    found = piece_codec.encoded_pieces(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    found = packing.packed_sequences(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier in the corpus."""
    return line_dedup.without_repeated_runs(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fitted_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed formats, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data_spans.personal_spans(docs, personal_data_spans.fitted_spans(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("fixed", lambda x: x["kind"])

    def counted(kind: str) -> Column:
        return (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[counted(kind) for kind in personal_data_spans.KINDS],
        F.sha2(listed("fixed").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs per document, the one that repeats most often, and digests of all."""

    def more_often(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        # The runs come by start and period; an explicit order keeps the first of equals in front.
        earlier = F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])
        return F.when((left > right) | ((left == right) & earlier), -1).when((left == right) & ~earlier, 0).otherwise(1)

    most = F.get(F.array_sort("runs", more_often), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fitted_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
