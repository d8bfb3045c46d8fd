"""Small helpers the corpus operators share: reading, storing and column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.values import let
from linkscope.session import stored, table_path

__all__ = ["WORD_BREAK", "let", "map_documents", "read", "stored", "words"]

#: Words are runs of characters other than space and the controls tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def map_documents(docs: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` in which ``doc_id`` stays exact.

    pandas reads whole numbers beside a NULL as floats, which changes large ids,
    so the id travels as text.
    """
    sent = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    found = sent.mapInPandas(function, schema.replace("doc_id long", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")
