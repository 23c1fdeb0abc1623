"""Removal of repeated runs of lines, found with a suffix array over line ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.storage import located, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_repeated_runs(docs: DataFrame, min_chars: int = 150) -> DataFrame:
    """Delete every run of lines that an earlier place in the corpus already holds.

    A run is a sequence of lines of one document with at least ``min_chars`` characters in
    all (about 25 words), so short lines that recur by chance or by custom stay unless they
    stand in a longer copied passage. Lines are equal if they are once surrounding white
    space is removed; blank lines neither count nor interrupt a run, and they stay.
    "Earlier" follows ``doc_id`` (NULL first), then the place in the files, then the line.

    ``docs`` needs ``doc_id`` and ``text`` and must be read straight from files
    (``storage.stored`` writes a computed DataFrame to files). Returns one row per input
    row: ``doc_id``, ``text`` without the later copies, ``n_lines`` and ``n_removed``. Of
    repeated rows the first keeps its lines. NULL text stays NULL and has no lines; an
    empty table gives an empty result; other columns are ignored.
    """
    texts = located(docs, "doc_id", "text")
    removed = _later_copies(_numbered_lines(texts), min_chars)
    removed = removed.groupBy("file", "row").agg(F.collect_list("line").alias("removed"))
    every = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("removed"))
    return texts.join(removed, ["file", "row"], "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(left, lambda n: F.get(every, n)), "\n"))
        .alias("text"),
        F.coalesce(F.size(every), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )


def _numbered_lines(texts: DataFrame) -> DataFrame:
    """All lines that aren't blank, with consecutive positions ``at`` in corpus order.

    A line is known by two 64-bit hashes, which together are as good as the text itself.
    """

    def described(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("line"), F.xxhash64(line).alias("id"), F.xxhash64(F.lit(1), line).alias("id2"), F.length(line).alias("chars")
        )

    lines = F.transform(F.split("text", "\n"), lambda line, n: described(F.btrim(line, F.lit(WHITE_SPACE)), n))
    narrow = stored(
        texts.where(F.length("text") > 0).select("doc_id", "file", "row", F.filter(lines, lambda x: x["chars"] > 0).alias("lines")),
        "line-ids",
    )
    order = ["doc_id", "file", "row"]
    in_order = narrow.repartitionByRange(*order).sortWithinPartitions(*order)
    in_order = in_order.withColumn("doc", F.monotonically_increasing_id())
    each = in_order.select("doc", "file", "row", F.inline("lines"))
    return stored(each.withColumn("at", F.monotonically_increasing_id()), "numbered-lines")


def _later_copies(lines: DataFrame, min_chars: int) -> DataFrame:
    """``(file, row, line)`` of all lines in runs of ``min_chars`` that occur earlier.

    Prefix doubling gives, for lengths 1, 2, 4, ..., the interval of the suffix array that
    each position falls in, named by the interval's first position in the corpus. Two
    overlapping powers of two name the interval of any other length.

    Every maximal repeated run is covered by its shortest parts that still have
    ``min_chars``: one starts at its first line and, for each line after that, one ends
    there. Equal runs have equal shortest parts, so it is enough to look at these.
    """
    single = _intervals(lines, ["id", "id2"])
    repeated = lines.join(single, ["id", "id2"]).select("doc", "file", "row", "line", "at", "chars", F.col("first").alias("name0"))
    stretches = _stretches(repeated, min_chars)

    longest = stretches.agg(F.max(F.greatest("ahead", "behind")).alias("lines")).first()["lines"] or 0
    levels = 1
    in_stretch = Window.partitionBy("doc", "stretch").orderBy("at")
    while 1 << levels <= longest:
        half, name = f"name{levels - 1}", f"name{levels}"
        pairs = stretches.withColumn("next", F.lead(half, 1 << (levels - 1)).over(in_stretch))
        doubled = _intervals(pairs.where(F.col(half).isNotNull() & F.col("next").isNotNull()), [half, "next"])
        pairs = pairs.join(doubled.withColumnRenamed("first", name), [half, "next"], "left").drop("next")
        stretches = stored(pairs, "line-intervals")
        levels += 1

    parts = stretches.where("ahead > 0").select(F.col("at").alias("start"), F.col("ahead").alias("size"))
    parts = parts.unionByName(
        stretches.where("behind > 0").select((F.col("at") - F.col("behind") + 1).alias("start"), F.col("behind").alias("size"))
    ).distinct()
    level = F.floor(F.log2("size")).cast("int")
    names = stretches.select("at", F.array(*[f"name{n}" for n in range(levels)]).alias("names"))
    parts = parts.withColumn("level", level).withColumn("tail", F.col("start") + F.col("size") - F.expr("shiftleft(1, level)"))
    parts = parts.join(names.toDF("start", "start_names"), "start").join(names.toDF("tail", "tail_names"), "tail")
    parts = parts.select(
        "start", "size", F.get("start_names", "level").alias("name"), F.get("tail_names", "level").alias("tail_name")
    ).dropna()
    parts = stored(parts.withColumnRenamed("start", "at"), "line-runs")
    runs = _intervals(parts, ["size", "name", "tail_name"])
    copies = parts.join(runs, ["size", "name", "tail_name"]).where("at > first")
    ends = copies.groupBy("at").agg(F.max(F.col("at") + F.col("size")).alias("end"))
    covered = F.max("end").over(in_stretch.rowsBetween(Window.unboundedPreceding, 0))
    marked = stretches.join(ends, "at", "left").withColumn("covered", covered)
    return marked.where("covered > at").select("file", "row", "line")


def _intervals(positions: DataFrame, key: list[str]) -> DataFrame:
    """The first position of each key that occurs more than once.

    It is stored before it is joined to the positions again, so that Spark can see the
    size of both sides and split the share of a very frequent key.
    """
    groups = positions.groupBy(*key).agg(F.count("*").alias("copies"), F.min("at").alias("first"))
    return stored(groups.where("copies > 1").drop("copies"), "repeated-runs")


def _stretches(repeated: DataFrame, min_chars: int) -> DataFrame:
    """Unbroken stretches of repeated lines that have ``min_chars`` characters or more.

    ``ahead`` is the number of lines from a line on that first reaches ``min_chars``, and
    ``behind`` the same backwards from it; 0 if the stretch ends before.
    """
    in_doc = Window.partitionBy("doc").orderBy("at")
    rows = repeated.withColumn("stretch", F.col("at") - F.row_number().over(in_doc))
    stretch = Window.partitionBy("doc", "stretch")
    rows = rows.withColumn("through", F.sum("chars").over(stretch.orderBy("at"))).withColumn("total", F.sum("chars").over(stretch))
    rows = rows.where(F.col("total") >= min_chars).withColumn("before", F.col("through") - F.col("chars"))
    ahead = F.count("*").over(stretch.orderBy("before").rangeBetween(0, min_chars - 1))
    behind = F.count("*").over(stretch.orderBy("through").rangeBetween(1 - min_chars, 0))
    rows = rows.withColumn("ahead", F.when(F.col("total") - F.col("before") >= min_chars, ahead).otherwise(0))
    rows = rows.withColumn("behind", F.when(F.col("through") >= min_chars, behind).otherwise(0))
    return stored(rows.drop("through", "total", "before", "chars"), "repeated-stretches")
