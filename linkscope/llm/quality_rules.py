"""Quality rules whose limits follow each source: adaptive thresholds from quantile sketches.

Fixed rules first reject texts that are too short or mostly repeat themselves.
The other limits are learnt from the corpus: a KLL sketch of every trait per
language and source gives the quartiles, and a document is rejected when a
trait lies far above the upper quartile of its own source. Sketches merge, so
the quartiles of a source lean on those of its language, less the larger it is.

Everything is a DataFrame expression; texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.tables import let, read, stored, words

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Trait:
    """A share that grows with junk. ``least_spread`` keeps the fence off a source without variation."""

    name: str
    value: Column
    least_spread: float


def traits() -> list[Trait]:
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return [
        Trait("symbol_rate", per_word("n_symbols"), 0.04),
        Trait("upper_share", F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)), 0.05),
        Trait("repeat_share", per_word("n_repeat_words"), 0.08),
    ]


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur at least twice, each word counted once."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        twin = lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
        return F.sort_array(F.array_compact(F.transform(s, lambda x, k: F.when(twin(x, k), x["i"]))))

    # A window adds the words up to the next repeated window, and all its words when that is far.
    added = lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW_WORDS), F.get(p, k + 1) - x))
    return let(numbered, lambda s: let(starts(s), lambda p: F.aggregate(added(p), F.lit(0), lambda a, x: a + x)))


def _repeated_words(tokens: Column) -> Column:
    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(h) - (WINDOW_WORDS - 1))
        found = F.transform(at, lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS)))
        return F.when(F.size(h) >= WINDOW_WORDS, found).otherwise(F.array().cast("array<bigint>"))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return let(
        let(hashes, windows),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w)),
    )


def text_metrics(docs: DataFrame, *carried: str) -> DataFrame:
    """Word, symbol and repetition counts of every whole text; a NULL text counts as empty.

    The columns ``carried`` are passed on unchanged.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), words(F.col("text")).alias("words"), *carried)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _without(F.col("text"), "[#*$%&|<>]+"),
        "n_dup_lines": _repeated_lines(F.col("text")),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_upper": _without(F.col("text"), r"\p{Lu}+"),
    }
    return split.select("doc_id", "lang", "source", *(c.cast("long").alias(n) for n, c in counts.items()), *carried)


def source_fences(metrics: DataFrame, spread: float = 4.0, lang_docs: int = 200) -> DataFrame:
    """The highest accepted value of every trait, per language and source.

    A fence is the upper quartile plus ``spread`` times the distance between
    the quartiles. The quartiles are means of those of the source, weighted by
    its documents, and those of its whole language, which weigh as ``lang_docs``
    documents. So no fence jumps when a source grows.
    """
    known = traits()
    by_source = metrics.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), *(F.kll_sketch_agg_double(t.value).alias(t.name) for t in known)
    )
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(t.name).alias(f"lang_{t.name}") for t in known)
    )

    def quartile(t: Trait, q: float) -> Column:
        own, lang = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (t.name, f"lang_{t.name}"))
        return (F.col("docs") * own + lang_docs * lang) / (F.col("docs") + lang_docs)

    def fence(t: Trait) -> Column:
        low, high = quartile(t, 0.25), quartile(t, 0.75)
        return high + spread * F.greatest(high - low, F.lit(t.least_spread))

    both = by_source.join(by_lang, by_source["lang"].eqNullSafe(by_lang["of_lang"]))
    return both.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(fence(t).alias(f"max_{t.name}") for t in known)
    )


def _judged(metrics: DataFrame) -> DataFrame:
    """``metrics`` with its fences, ``base_failed`` and ``kept``.

    The fences are stored first, so that Spark knows their size when it picks the join.
    """
    fences = stored(source_fences(metrics), "quality-fences")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    inside = F.lit(True)
    for t in traits():
        inside = inside & (t.value <= F.col(f"max_{t.name}"))
    same = metrics["lang"].eqNullSafe(fences["of_lang"]) & metrics["source"].eqNullSafe(fences["of_source"])
    judged = metrics.join(fences, same, "left")
    return judged.withColumns({"base_failed": base_failed, "kept": ~base_failed & inside})


def rate_documents(docs: DataFrame) -> DataFrame:
    """One verdict per row of ``docs`` (``doc_id, text, lang, source``; further columns are ignored).

    Rows with a NULL text have no words and fail; a NULL language or source is a
    group of its own. Repeated rows each get the same verdict.
    """
    return _judged(stored(text_metrics(docs), "quality-metrics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_upper", *(f"max_{t.name}" for t in traits()),
    )


def accepted_by_rules(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``rate_documents`` keeps, with all their columns.

    Rows are stored next to their counts, so no text is shuffled to meet its verdict.
    """
    whole = docs.withColumn("whole_row", F.struct(*docs.columns))
    judged = _judged(stored(text_metrics(whole, "whole_row"), "quality-metrics"))
    return judged.where("kept").select("whole_row.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document: counts, the fixed rules and the adaptive verdict."""
    return rate_documents(read(spark, data_dir, "documents"))
