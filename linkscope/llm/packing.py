"""Pack documents into training sequences of fixed capacity: greedy fill, then best two for one.

How full sequences get depends only on how many pieces have each length. The
plan is therefore made from that histogram, whose size is the capacity and not
the corpus: fill a bin greedily with the longest pieces that fit, then exchange
its smallest piece for two unpacked ones that fit the widened gap more tightly,
and use the resulting mix as often as pieces last. Tasks then place their own
pieces by rank, so no task sees the pieces of others.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.encoding import encoder, tokenizer_path
from linkscope.llm.tables import map_documents, read, stored

CAPACITY = 2048
END_ID = 0


def _best_two(lengths: np.ndarray, left: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum up to ``room``."""
    first = lengths[lengths < room]
    if not len(first):
        return None
    at = np.searchsorted(lengths, room - first, side="right") - 1
    second = np.where(at >= 0, lengths[at], 0)
    # A length can be paired with itself only if two pieces have it; else take the next smaller one.
    alone = (second == first) & (left[first] < 2)
    second = np.where(alone, np.where(at > 0, lengths[np.maximum(at - 1, 0)], 0), second)
    total = np.where(second > 0, first + second, 0)
    k = int(total.argmax())
    return (int(first[k]), int(second[k])) if total[k] else None


def plan_bins(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Mixes of lengths and how often to use each; ``counts[n]`` pieces have length ``n``.

    The capacity is the last index. Every piece is used exactly once.
    """
    capacity, left, plan = len(counts) - 1, counts.copy(), []
    left[0] = 0
    while left.any():
        mix, gap = [], capacity
        while gap:
            fitting = np.flatnonzero(left[: gap + 1])
            if not len(fitting):
                break
            mix.append(int(fitting[-1]))
            left[mix[-1]] -= 1
            gap -= mix[-1]
        while gap and len(mix) > 1:
            smallest = mix[-1]
            pair = _best_two(np.flatnonzero(left), left, gap + smallest)
            if not pair or sum(pair) <= smallest:
                break
            left[smallest] += 1
            mix = sorted([*mix[:-1], *pair], reverse=True)
            left[list(pair)] -= 1 if pair[0] != pair[1] else 2
            gap = capacity - sum(mix)
        uses = Counter(mix)
        again = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= again * k
        plan.append((tuple(mix), again + 1))
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, rows ``(first rank, first sequence, offset)``: where pieces go by their rank."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used, sequence = Counter(), 0
    for mix, times in plan:
        offset = 0
        for length in mix:
            found.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode every text, add the end id and cut what is longer than ``capacity``.

    ``part`` and ``rank`` number the pieces of one length within the task that made them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer_file).encode(batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    body = ids[at : at + 4 * capacity]
                    length = len(body) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(body), part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    return map_documents(docs.select("doc_id", "text"), cut, schema)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its sequence and its offset there.

    ``docs`` has ``doc_id, text``; other columns are ignored. A NULL or empty
    text is one piece holding the end id; repeated rows and rows with a NULL id are
    packed each.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, capacity), "packing-pieces")
    held = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("held"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("held").alias("held")).collect():  # at most one row per length
        counts[row["length"]] = row["held"]
    placed = slots(plan_bins(counts))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros((2, len(batch)), np.int64)
            rank = (batch["rank"] + batch["before"]).to_numpy()
            for length, rows in batch.groupby("length").indices.items():
                runs = placed[length]
                run = runs[np.searchsorted(runs[:, 0], rank[rows], side="right") - 1]
                sequence[rows], offset[rows] = run[:, 1] + rank[rows] - run[:, 0], run[:, 2]
            kept = batch[["doc_id", "piece", "start", "length", "ids_crc32"]]
            yield kept.assign(sequence_id=sequence, offset=offset)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("part", "length", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_documents(pieces.join(before, ["part", "length"]), place, schema)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
