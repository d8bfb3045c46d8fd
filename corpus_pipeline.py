"""From raw documents to packed training sequences, as stages that each read the last one's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.encoding import tokenizer_path
from linkscope.llm.line_dedup import drop_repeated_lines
from linkscope.llm.near_duplicates import near_duplicate_classes
from linkscope.llm.packing import pack
from linkscope.llm.quality_classifier import accepted_by_model, fit_on_labels
from linkscope.llm.quality_rules import accepted_by_rules
from linkscope.llm.tables import read, stored


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``; rows that share an id stay together."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi")


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with an id in every row; a NULL id becomes a hash of the text, from 2^62 on to sort after usual ids."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie outside their source's fences."""
    return accepted_by_rules(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, does not accept."""
    model = fit_on_labels(docs, read(spark, sf_dir, "labels"))
    return accepted_by_model(docs, model)


def apply_line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of all but the first document that has them."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in cut.columns else cut


def apply_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates, and one of its repeated rows."""
    docs = _identified(docs)
    return _only(docs, near_duplicate_classes(docs).where("doc_id = component_id")).dropDuplicates(["doc_id", "text"])


def apply_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in sequences of 2048 tokens."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("line dedup", apply_line_dedup),
    ("near duplicates", apply_near_duplicates),
    ("packing", apply_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
