"""Token counts from a transducer whose chunk results compose.

The tokenizer is compiled to a deterministic transducer that starts anew with
every unit (white space and the word after it). A chunk of a text acts on any
state it may be entered in as one small map: the open unit on its left, the
tokens in between and the open unit on its right. Such maps compose
associatively, so chunks are counted in parallel, however long the text is, and
a scan over each document's maps closes the units that chunks had cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.encoding import encoder, tokenizer_path
from linkscope.llm.tables import map_documents, read
from linkscope.llm.transducer import counter

CHUNK_CHARACTERS = 1 << 16
MAX_TOKENS = 512
#: ``through`` marks a chunk inside one unit: its text is ``left`` and nothing closes there.
CHUNK_MAP = "left string, inner long, right string, through boolean"


def chunk_map(units: list[str], first: bool, last: bool) -> tuple[list[str], tuple[str, str, bool]]:
    """The closed units of a chunk, and its open units ``(left, right, through)``."""
    if first and last:
        return units, ("", "", False)
    if len(units) < 2 and not first and not last:
        return [], ("".join(units), "", True)
    left = "" if first or not units else units[0]
    rest = units if first else units[1:]
    right = "" if last or not rest else rest[-1]
    return rest[:-1] if right else rest, (left, right, False)


def closed_units(maps: list[dict]) -> Iterator[str]:
    """Scan a document's chunk maps in order and yield the units they cut."""
    open_unit = ""
    for m in maps:
        open_unit += m["left"]
        if not m["through"]:
            yield open_unit
            open_unit = m["right"]
    yield open_unit


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A NULL text counts as empty and has no tokens; repeated rows and
    rows with a NULL id are counted each.
    """

    def count(texts: list[str]) -> list[int]:
        return list(counter(tokenizer_file).count(texts))

    def chunk_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = encoder(tokenizer_file).units
        for batch in batches:
            closed, opened = [], []
            for text, first, last in zip(batch["text"], batch["at"] == 0, batch["last"], strict=True):
                inner, ends = (text, ("", "", False)) if first and last else chunk_map(units(text), first, last)
                closed.append("".join(inner))
                opened.append(ends)
            left, right, through = zip(*opened, strict=True) if opened else ((), (), ())
            kept = batch[["row", "doc_id", "at", "n_bytes"]]
            yield kept.assign(left=left, inner=count(closed), right=right, through=through)

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [list(closed_units(maps)) if len(maps) > 1 else [] for maps in batch["maps"]]
            added = [sum(count(units)) for units in cut]
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=batch["inner"] + added)

    text = F.coalesce("text", F.lit(""))
    last = F.greatest(F.length("text") - 1, F.lit(0)).cast("int") / CHUNK_CHARACTERS
    cut = F.transform(
        F.sequence(F.lit(0), F.floor(last).cast("int")),
        lambda i: F.substring(F.col("text"), i * CHUNK_CHARACTERS + 1, F.lit(CHUNK_CHARACTERS)),
    )
    chunks = (
        docs.select("doc_id", text.alias("text"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", cut.alias("chunks"))
        .select("row", "doc_id", F.size("chunks").alias("n"), F.posexplode("chunks").alias("at", "text"))
        .select("row", "doc_id", "at", "text", (F.col("at") == F.col("n") - 1).alias("last"))
        .withColumn("n_bytes", F.octet_length("text").cast("long"))
    )
    mapped = map_documents(chunks, chunk_maps, f"row long, doc_id long, at int, n_bytes long, {CHUNK_MAP}")
    by_row = mapped.groupBy("row", "doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("inner").alias("inner"),
        F.sort_array(F.collect_list(F.struct("at", "left", "right", "through"))).alias("maps"),
    )
    counted = map_documents(by_row, totals, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
