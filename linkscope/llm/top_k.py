"""Exact top-k inner products in three phases with one uniform threshold.

A score is the sum of partial scores over blocks of dimensions.

1. Every task ranks its rows by each partial score, resolves the leaders
   exactly and sends its best scores; the k-th best per query is a safe cutoff.
2. A row that reaches the cutoff must reach an equal share of it in at least
   one block. Only such entries are collected.
3. Their remaining blocks are added, and the exact scores are ranked.

Queries are taken in groups of bounded size, which is all that is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.tables import read, stored

DIMENSION_BLOCKS = 4
GROUP_QUERIES = 8192
#: Rows scored at once per task, so that a score matrix stays small.
MATRIX_CELLS = 1 << 21
SCALE = 256


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id, parts``: components times 256, rounded down.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    parts = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", parts.alias("parts"))


def _matrix(parts: pd.Series, width: int) -> np.ndarray:
    """Rows as float64 of one width: shorter vectors get zeros, which add nothing to a score."""
    out = np.zeros((len(parts), width))
    for row, values in zip(out, parts, strict=True):
        row[: len(values)] = values[:width]
    return out


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search_group(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    spark = rows.sparkSession
    width = max(map(len, queries["parts"]), default=0)
    asked = spark.sparkContext.broadcast((queries["vec_id"].to_numpy(), _matrix(queries["parts"], width)))
    blocks = [b for b in np.array_split(np.arange(width), DIMENSION_BLOCKS) if len(b)]
    schema = "query_id long, vec_id long, score long"

    def partial_scores(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row ids and their partial scores (block, query, row); a query's own row gets minus infinity."""
        ids, q = asked.value
        step = max(1, MATRIX_CELLS // max(1, len(ids)))
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.iloc[at : at + step]
                x, own = _matrix(some["parts"], width), some["vec_id"].to_numpy()
                partial = np.stack([q[:, b] @ x[:, b].T for b in blocks] or [np.zeros((len(ids), len(own)))])
                partial[:, ids[:, None] == own[None, :]] = -np.inf
                yield own, partial

    def best(own: np.ndarray, total: np.ndarray, allowed: np.ndarray) -> Iterator[pd.DataFrame]:
        """Per query the k best allowed rows, ties to the smaller id."""
        query, row = np.nonzero(allowed & np.isfinite(total))
        found = pd.DataFrame({"query_id": asked.value[0][query], "vec_id": own[row], "score": total[query, row]})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield found.groupby("query_id").head(k).astype("int64")

    def local_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, partial in partial_scores(batches):
            leads, top = np.zeros(partial.shape[1:], bool), min(k, len(own))
            for scores in partial:
                np.put_along_axis(leads, np.argpartition(-scores, top - 1, axis=1)[:, :top], True, axis=1)
            yield from best(own, partial.sum(axis=0), leads)

    cutoffs = _ranked(rows.mapInPandas(local_lists, schema), k).where(F.col("rank") == k)
    known = cutoffs.select("query_id", "score").toPandas()  # one row per query of the group
    cutoff = known.set_index("query_id")["score"].reindex(asked.value[0]).fillna(-np.inf).to_numpy(float)

    def sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = (cutoff / max(1, len(blocks)))[:, None]
        for own, partial in partial_scores(batches):
            reaching = (partial >= share).any(axis=0)
            total = partial.sum(axis=0)
            yield from best(own, total, reaching & (total >= cutoff[:, None]))

    return _ranked(rows.mapInPandas(sufficient, schema), k).select("query_id", "rank", "vec_id", "score")


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries``, without the query's own id.

    Both have ``vec_id, parts`` with whole numbers. Scores are exact below
    2**53. A query id that repeats asks once, with its smallest vector.
    """
    group = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() // GROUP_QUERIES))))
    asked = queries.groupBy("vec_id").agg(F.min("parts").alias("parts")).withColumn("group", group)
    groups = [r["group"] for r in asked.select("group").distinct().collect()]
    found = [
        stored(_search_group(vectors, asked.where(F.col("group") == g).drop("group").toPandas(), k), "top-k")
        for g in groups
    ]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, found, empty)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    rows = quantised(read(spark, data_dir, "embeddings"))
    return search(rows, rows.where(F.col("vec_id") % 50 == 0))
