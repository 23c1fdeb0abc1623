"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept, read from
files, and the folder with the other tables. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import exact_dedup, packing, personal_data, simhash_dedup, toxicity
from orderscope.llm.queries import NEAR_MAX_BITS, NEAR_SHINGLE_WORDS, PACKING_END_ID, SEQUENCE_TOKENS
from orderscope.llm.storage import stored, without_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fitted_model(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space."""
    return without_rows(docs, exact_dedup.exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by close SimHash fingerprints."""
    found = simhash_dedup.simhash_duplicates(docs, NEAR_SHINGLE_WORDS, NEAR_MAX_BITS)
    return without_rows(docs, found.where("NOT kept"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring the text's length up to date."""
    redacted = docs.withColumn("text", personal_data.redacted(F.col("text"), personal_data.fitted_spans(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and lay them out in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_sequences(docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
