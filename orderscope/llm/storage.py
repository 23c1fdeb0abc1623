"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from orderscope.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and return it as read back.

    This cuts the lineage: a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def located(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of a DataFrame read straight from files, with each row's ``file`` and ``row`` in it."""
    place = docs.metadataColumn("_metadata")
    return docs.select(*columns, place["file_path"].alias("file"), place["row_index"].alias("row"))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows at the places ``dropped(file, row)``; all columns stay as they are."""
    place = docs.metadataColumn("_metadata")
    here = (place["file_path"] == dropped["file"]) & (place["row_index"] == dropped["row"])
    return docs.join(dropped.select("file", "row"), here, "left_anti")
