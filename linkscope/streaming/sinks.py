"""Exactly-once result sinks for streaming aggregates.

``foreachBatch`` writes the aggregate rows that a micro-batch changed to
``<path>/batch_id=N``; a replayed batch overwrites its own folder, so retries
never duplicate. The current table is, per key, the row of the latest batch.

So that reading doesn't slow down as batches add up, every eighth folder also
takes in the seven before it, every 64th the 63 before it, and so on. A reader
then needs at most seven folders of each size, whatever the stream's age.
Folders taken in stay where they are; nothing reads them again, except a replay
of the batch that took them in, so old ones can be archived or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGED_FOLDERS = 8


def _covered(batches: int) -> int:
    """How many batches the folder of the last of ``batches`` holds: the largest power of eight dividing them."""
    covered = 1
    while batches % (covered * MERGED_FOLDERS) == 0:
        covered *= MERGED_FOLDERS
    return covered


def covering_batches(start: int, end: int) -> list[int]:
    """Batches whose folders hold everything from batch ``start`` to before batch ``end``."""
    found = []
    while end > start:
        found.append(end - 1)
        end -= _covered(end)
    return found


def _read_batches(spark: SparkSession, base: str, batch_ids: list[int]) -> DataFrame:
    """A missing folder is an error, as its rows would be missing too."""
    return spark.read.option("basePath", base).parquet(*[f"{base}/batch_id={i}" for i in batch_ids])


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")


def changelog_writer(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = covering_batches(batch_id + 1 - _covered(batch_id + 1), batch_id)
        if earlier:
            log = _read_batches(batch.sparkSession, base, earlier)
            batch = _latest(log.unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys)
        batch.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the values written by the latest micro-batch."""
    base = path.rstrip("/")
    batches = 1 + max(int(re.findall(r"/batch_id=(\d+)/", file)[-1]) for file in spark.read.parquet(base).inputFiles())
    return _latest(_read_batches(spark, base, covering_batches(0, batches)), keys).select(*columns)


def start_update_stream(agg: DataFrame, keys: list[str], out_path: str, checkpoint: str, name: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(out_path, keys))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()
