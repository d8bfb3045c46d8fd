"""Remove passages that repeat across the corpus, whatever lines surround them.

A passage is a run of whole lines, large enough by the sizes below. Every text is
laid out in overlapping runs just large enough to count. Which runs a passage
holds depends on its own lines only, and together they cover it, so a repeated
passage is found from its first line to its last. All but the first copy are cut.

Everything is a DataFrame expression. Runs are shuffled as digests; texts move
once, to be cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.tables import let, read, stored, words

#: Smaller passages stay: short lines such as headings and licences repeat legitimately.
LINE_WORDS = 50
RUN_WORDS = 20
#: No line of ``LINE_WORDS`` words is shorter than this.
LINE_BYTES = 2 * LINE_WORDS - 1
#: A run is first packed in one number, its first line times this plus its last line.
PACK = 1 << 32


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _digest(lines: Column) -> Column:
    """128 bits of SHA-256: runs with the same digest are taken for the same bytes."""
    return F.substring(F.unhex(F.sha2(F.array_join(lines, "\n"), 256)), 1, 16)


def line_runs(text: Column) -> Column:
    """The smallest passages of a text as ``start, end, digest``, lines numbered from 0.

    These are single lines of ``LINE_WORDS`` words and, for every ``RUN_WORDS``
    words in a row that touch several lines, those lines. More than
    ``RUN_WORDS`` words of one line add no further run, so they are left out.
    """

    def single(lines: Column) -> Column:
        long = lambda line: (F.octet_length(line) >= LINE_BYTES) & (F.size(words(line)) >= LINE_WORDS)
        return F.transform(lines, lambda line, i: F.when(long(line), i.cast("long") * (PACK + 1)))

    def several(lines: Column) -> Column:
        line_of_word = F.flatten(
            F.transform(lines, lambda line, i: F.array_repeat(i.cast("long"), F.least(F.size(words(line)), F.lit(RUN_WORDS))))
        )
        return let(
            line_of_word,
            lambda at: F.transform(
                F.slice(at, RUN_WORDS, F.size(at)),
                lambda end, w: F.when(F.get(at, w) < end, F.get(at, w) * PACK + end),
            ),
        )

    def runs(lines: Column) -> Column:
        packed = F.array_compact(F.array_distinct(F.concat(single(lines), several(lines))))
        start, end = lambda r: F.shiftright(r, 32).cast("int"), lambda r: (r % PACK).cast("int")
        return F.transform(
            packed,
            lambda r: F.struct(
                start(r).alias("start"),
                end(r).alias("end"),
                _digest(F.slice(lines, start(r) + 1, end(r) - start(r) + 1)).alias("digest"),
            ),
        )

    return let(_lines(text), runs)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``of_doc, of_text, drop``: per document the numbers of the lines in passages that occur earlier.

    A document is named by its id and the hash of its text. The first copy is
    the one in the smallest document id. A run that overlaps its own first copy
    is part of that copy and stays.
    """
    version = F.xxhash64("text").alias("version")
    placed = stored(docs.select("doc_id", version, F.inline(line_runs(F.col("text")))), "line-runs")
    place = F.struct("doc_id", "version", "start", "end")
    counted = placed.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(counted.where("n > 1").select("digest", "first"), "first-copies")
    in_first = (
        F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
        & (F.col("version") == F.col("first.version"))
        & (F.col("start") <= F.col("first.end"))
    )
    later = placed.join(first, "digest").where(~in_first)
    return later.groupBy(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_text")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("drop")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns and all rows stay.

    A text that only repeats earlier ones becomes empty; NULL stays NULL. Rows
    that share id and text are one document and are treated alike.
    """
    drop = repeated_lines(docs)
    same = docs["doc_id"].eqNullSafe(drop["of_doc"]) & (F.xxhash64(docs["text"]) == drop["of_text"])
    kept = lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop["drop"]), lambda i: F.get(lines, i)
    )
    text = F.when(drop["drop"].isNull(), docs["text"]).otherwise(F.array_join(let(_lines(docs["text"]), kept), "\n"))
    return docs.join(drop, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    return drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
