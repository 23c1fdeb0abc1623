"""A tokenised corpus on disk: concatenated ids with Elias-Fano document boundaries.

The store is a Parquet folder, so it works on any storage Spark writes to and a failed or
repeated task never leaves half a file. Each row is a block of whole documents:

| column | meaning |
| --- | --- |
| ``shard``, ``block`` | position of the block; shards, then blocks, follow ascending doc_id |
| ``first`` | ids in the shard before this block |
| ``tokens`` | ids in this block |
| ``doc_ids`` | the documents, in order |
| ``id_bytes`` | 2 or 4 bytes an id |
| ``ids`` | the ids of all documents, end to end, little-endian |
| ``low_bits``, ``low``, ``high`` | where each document ends in ``ids`` (see ``elias_fano``) |
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm import elias_fano
from orderscope.llm.tokens import text_encoder

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = (
    "shard int, block int, first long, tokens long, doc_ids array<long>, "
    "id_bytes int, ids binary, low_bits int, low binary, high binary"
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write the store to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty texts
    hold the end id alone. Documents without an id come first; rows with the same id are
    all written, in no set order. An empty table gives a store without documents.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        number = first = 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(np.append(encoder.encode(text), np.uint32(end_id)))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield _block(shard, number, first, doc_ids, ids)
                    number, first, size, doc_ids, ids = number + 1, first + size, 0, [], []
        if doc_ids:
            yield _block(shard, number, first, doc_ids, ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def _block(shard: int, number: int, first: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> pd.DataFrame:
    joined, ends = np.concatenate(ids), np.cumsum([len(one) for one in ids])
    width = 2 if joined.max() < 1 << 16 else 4
    row = [shard, number, first, len(joined), doc_ids, width, joined.astype(f"<u{width}").tobytes()]
    names = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
    return pd.DataFrame([[*row, *elias_fano.encode(ends)]], columns=names)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it in the store; ``ids`` holds the
    document's own ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard, so as many rows as the writing job had tasks.
    sizes = blocks.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                ids = np.frombuffer(block.ids, dtype=f"<u{block.id_bytes}").astype("<u4")
                boundaries = elias_fano.Sequence(block.low_bits, block.low, block.high)
                ends = boundaries.select(np.arange(len(boundaries)))
                starts = np.append(0, ends[:-1])
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(block.doc_ids, dtype="Int64"),
                        "start": block.shard_start + block.first + starts,
                        "n_tokens": ends - starts,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                    }
                )

    return blocks.join(F.broadcast(starts), "shard").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
