"""Exact deduplication with a streaming state that remembers every text ever seen."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.storage import located, stored
from orderscope.session import scratch_path, session_settings

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bits of the filter that tells which digests may repeat: 8 MB.
FILTER_BITS = 1 << 26
#: Bits that Spark's bitmap functions keep in one row.
BITMAP_BITS = 1 << 15
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256_of(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def exact_duplicates(
    docs: DataFrame, state: str | None = None, digest: Callable[[Column], Column] = sha256_of
) -> DataFrame:
    """Group documents whose texts are equal once white space is removed.

    ``docs`` needs ``doc_id`` and ``text`` and must be read straight from files, because a
    document is located by its file and row number (``storage.stored`` writes a computed
    DataFrame to files). Returns one row per input row: ``doc_id``, ``digest``,
    ``group_size``, ``keep_id``, ``kept``, and the locator ``file`` and ``row``.

    A short description of each document goes through a stream whose state, held on disk
    by RocksDB, keeps one entry per digest without expiry: how many texts had it, and the
    id and place of the best one. Best is the longest original text, then the smallest id
    (NULL last), then the first place, so exactly one of several identical rows is kept.
    Give the same ``state`` folder on later calls to judge new documents against all
    earlier ones; without it the state starts empty.

    Equal digests are not trusted: the full texts behind each digest seen more than once are
    compared, and different texts that share one are grouped by the texts themselves. Texts
    of earlier calls are read again at their stored places, so the Parquet files they came
    from must still be there. Texts whose digest is new stay where they are, but for the few
    that a filter of fixed size takes for repeated ones.

    NULL text counts as empty, so NULL, empty and blank texts form one group. An empty
    table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    kept_state = state is not None
    state = state or scratch_path(spark, "seen-texts")
    texts = _described(located(docs, "doc_id", "text"), digest)
    arrived = stored(texts.drop("content"), "arrived-documents")

    _remember(arrived, state)
    seen = spark.read.format("statestore").load(f"{state}/checkpoint")
    seen = seen.select("key.digest", "value.*").toDF("digest", "group_size", "best")
    # Each reading opens the state of every partition, so it is read once.
    seen = stored(seen.where("group_size > 1"), "repeated-texts")

    hits = stored(seen.select("digest").join(arrived, "digest", "left_semi"), "repeated-digests")
    compared = _perhaps_among(texts, hits).withColumn("new", F.lit(True))
    if kept_state:
        compared = compared.unionByName(_earlier_texts(arrived, hits, state, digest).withColumn("new", F.lit(False)))
    # Distinct texts are counted after map-side combining, so copies never travel together.
    per_digest = compared.select("digest", "content").distinct().groupBy("digest").count()
    shared = stored(per_digest.where("count > 1").select("digest"), "shared-digests")
    if shared.isEmpty():
        return _decided(arrived, seen, ["digest"])
    clashing = compared.join(shared, "digest")
    by_text = clashing.groupBy("digest", "content").agg(*_summary())
    return _decided(arrived.join(shared, "digest", "left_anti"), seen, ["digest"]).unionByName(
        _decided(clashing.where("new"), by_text, ["digest", "content"])
    )


def _described(texts: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``texts(doc_id, text, file, row)`` with their digest, length and content without white space."""
    content = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    length = F.coalesce(F.length("text"), F.lit(0))
    return texts.select(digest(content).alias("digest"), "doc_id", length.alias("length"), "file", "row", content.alias("content"))


def _perhaps_among(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """All ``texts`` whose digest is among ``digests``, and a few others.

    The digests are hashed to bits of a bitmap. Its size doesn't depend on their number, so
    it can always be broadcast, and no text is shuffled to be looked up.
    """
    bit = F.pmod(F.xxhash64("digest"), F.lit(FILTER_BITS))
    row, place = F.floor(bit / BITMAP_BITS), (bit % BITMAP_BITS).cast("int")
    bitmap = digests.groupBy(row.alias("bitmap_row")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.join(F.broadcast(bitmap), row == F.col("bitmap_row")).where(F.getbit(byte, place % 8) == 1)
    return found.drop("bitmap_row", "bits")


def _earlier_texts(arrived: DataFrame, hits: DataFrame, state: str, digest: Callable[[Column], Column]) -> DataFrame:
    """The documents of earlier calls behind ``hits``, read at the places noted when they arrived."""
    spark = arrived.sparkSession
    noted = spark.read.schema(arrived.schema).parquet(f"{state}/arrived").join(hits, "digest", "left_semi")
    places = stored(noted.join(arrived, "file", "left_anti").select("doc_id", "file", "row").distinct(), "earlier-places")
    files = [row["file"] for row in places.select("file").distinct().collect()]
    if not files:
        return _described(places.withColumn("text", F.lit(None).cast("string")), digest)
    return _described(located(spark.read.schema("text string").parquet(*files), "text").join(places, ["file", "row"]), digest)


def _summary() -> list[Column]:
    best = F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("file"), F.col("row"))
    return [F.count("*").alias("group_size"), F.min(best).alias("best")]


def _remember(arrived: DataFrame, state: str) -> None:
    """Add descriptions of documents to the streaming state kept under ``state``."""
    spark = arrived.sparkSession
    arrived.write.mode("append").parquet(f"{state}/arrived")
    # Without preallocated logs a partition with little state takes kilobytes, not megabytes.
    # Closed after its task, it takes no memory while the other partitions are at work.
    with session_settings(
        spark,
        spark__sql__streaming__stateStore__providerClass=ROCKSDB,
        spark__sql__streaming__stateStore__rocksdb__allowFAllocate="false",
        spark__sql__streaming__stateStore__unloadOnCommit="true",
    ):
        arrivals = spark.readStream.schema(arrived.schema).parquet(f"{state}/arrived")
        arrivals.groupBy("digest").agg(*_summary()).writeStream.format("noop").outputMode("update").option(
            "checkpointLocation", f"{state}/checkpoint"
        ).trigger(availableNow=True).start().awaitTermination()


def _decided(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Attach each row's group; only groups of several rows take part in the join."""
    best = F.col("best")
    several = groups.where("group_size > 1").select(
        *key, "group_size", best["doc_id"].alias("keep_id"), best["file"].alias("keep_file"), best["row"].alias("keep_row")
    )
    single = F.col("group_size").isNull()
    return rows.join(several, key, "left").select(
        "doc_id",
        "digest",
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        (single | ((F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row")))).alias("kept"),
        "file",
        "row",
    )
