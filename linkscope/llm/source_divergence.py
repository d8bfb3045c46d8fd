"""How far the sources of a language differ in their words, from bitmaps of equal counts.

Words of a language are dealt into blocks. In a block, every source has a bitset
of the words for each number of times that it uses them; the words that it lacks
are the complement of the others. Two bitsets' common bits count the words with
one pair of numbers, which all differ alike, so a few ANDs per pair of sources
replace one subtraction per word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.streams import map_rows
from linkscope.llm.tables import read, stored

#: Words in fewer documents of their language are left out.
LEAST_DOCUMENTS = 30
SHOWN_TERMS = 50
#: A share is one part in so many, after this many extra uses of every word.
SCALE, EXTRA = 1_000_000_000, 5
BLOCK_TERMS = 512
#: Counted words held by a task before it passes their sums on.
HELD_TERMS = 1_000_000
#: 64-bit words of bitsets compared at once.
COMPARED_WORDS = 1 << 21

#: Bytes outside words become spaces; capitals become small letters.
_LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The runs of ASCII letters and other non-ASCII characters, with A-Z as a-z."""
    return text.encode().translate(_LETTERS).split()


def _count_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Uses and documents of each word per language and source; an empty word stands for the source itself."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def held() -> Iterator[tuple]:
        for group, counts in uses.items():
            for term, n in counts.items():
                yield *group, term.decode(), n, documents[group][term]
        uses.clear()
        documents.clear()

    n_held = 0
    for lang, source, text in rows:
        found, counts = terms(text), uses[lang, source]
        found.append(b"")
        n_held -= len(counts)
        counts.update(found)
        documents[lang, source].update(set(found))
        n_held += len(counts)
        if n_held > HELD_TERMS:
            yield from held()
            n_held = 0
    yield from held()


def share(uses: Column, all_uses: Column, n_terms: Column) -> Column:
    """A word's share in parts of ``SCALE``, rounded down, plus one; exact for any counts."""
    exact = lambda c: c.cast("decimal(28,0)")
    whole = exact(all_uses) + exact(n_terms) * EXTRA
    part = F.call_function("div", exact(uses + EXTRA) * F.lit(SCALE), F.when(whole > 0, whole))
    return F.coalesce(part, F.lit(0)) + 1


def popcounts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common bits of every row of ``a`` with every row of ``b``."""
    out = np.empty((len(a), len(b)), np.int64)
    step = max(1, COMPARED_WORDS // max(1, b.size))
    for at in range(0, len(a), step):
        out[at : at + step] = np.bitwise_count(a[at : at + step, None] & b[None]).sum(axis=2, dtype=np.int64)
    return out


def block_divergence(rows: list[tuple]) -> Iterator[tuple[str, str, int]]:
    """``source, other, value`` for all sources of a block, from rows of source, term, uses and share.

    Each source has a row with an empty term and the share of words it lacks.
    """
    ids = {term: i for i, term in enumerate({r[1] for r in rows if r[1]})}
    names, starts, shares, sets = [], [], [], []
    for source, own in groupby(sorted(rows), key=lambda r: r[0]):
        (_, _, _, lacking), *used = own
        levels = defaultdict(list)
        for _, term, uses, part in used:
            levels[uses, part].append(ids[term])
        cells = np.zeros((len(levels) + 1, -(-len(ids) // 64) * 64), bool)
        for level, members in zip(cells[1:], levels.values(), strict=True):
            level[members] = True
        cells[0, : len(ids)] = ~cells[1:, : len(ids)].any(axis=0)
        names.append(source)
        starts.append(len(shares))
        shares += [lacking, *(part for _, part in levels)]
        sets.append(np.packbits(cells, axis=1).view(np.uint64))
    bits, parts = np.concatenate(sets), np.array(shares, np.int64)
    for i, own in enumerate(sets[:-1]):
        first, rest = starts[i], starts[i + 1]
        common = popcounts(own, bits[rest:])
        apart = common * np.abs(parts[first:rest, None] - parts[None, rest:])
        sums = np.add.reduceat(apart.sum(axis=0), np.array(starts[i + 1 :]) - rest)
        for other, value in zip(names[i + 1 :], sums.tolist(), strict=True):
            yield names[i], other, value
            yield other, names[i], value


def divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the sources of every language.

    Part ``pair`` ranks the other sources by the summed difference of all words'
    shares, part ``term`` the words that the source uses more than its language
    does. NULL texts, languages and sources count as empty. A language without
    words in enough documents still has its pairs, with value 0.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = map_rows(docs.select(*text), _count_terms, "lang string, source string, term string, uses long, documents long", 10_000)
    uses = stored(counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")), "source-terms")
    real = uses.where("term != ''")
    in_lang = real.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("n"))
    kept = stored(in_lang.where(F.col("n") >= LEAST_DOCUMENTS).drop("n"), "language-terms")
    cells = stored(real.drop("documents").join(kept, ["lang", "term"]), "source-terms")
    langs = kept.groupBy("lang").agg(F.sum("lang_uses").alias("lang_total"), F.count(F.lit(1)).alias("n_terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = uses.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.na.fill(0), "sources")
    own = cells.join(groups, ["lang", "source"]).withColumn("share", share(F.col("uses"), F.col("total"), F.col("n_terms")))
    own = stored(own, "source-shares")

    in_language = share(F.col("lang_uses"), F.col("lang_total"), F.col("n_terms"))
    more = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - in_language).alias("value"))
    n_blocks = F.ceil(F.greatest("n_terms", F.lit(1)) / BLOCK_TERMS)
    used = own.select("lang", F.pmod(F.xxhash64("term"), n_blocks).alias("block"), "source", "term", "uses", "share")
    lacking = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"), "source", F.lit("").alias("term"),
        F.lit(0).alias("uses"), share(F.lit(0), F.col("total"), F.col("n_terms")).alias("share"),
    )

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (lang, _), members in groupby(rows, key=lambda r: r[:2]):
            for pair in block_divergence([m[2:] for m in members]):
                yield lang, *pair

    dealt = used.union(lacking).repartition("lang", "block").sortWithinPartitions("lang", "block")
    pairs = map_rows(dealt, compare, "lang string, source string, item string, value long")
    apart = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order))
    every = ranked(apart.select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return every.union(ranked(more.where("value > 0")).where(F.col("rank") <= SHOWN_TERMS))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of all documents differ in their words, and by which."""
    return divergence(read(spark, data_dir, "documents"))
