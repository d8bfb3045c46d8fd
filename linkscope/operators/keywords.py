"""Words that set each half-year's headlines apart, by log-likelihood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkscope.operators.cleaning import ENRICHED_LINKS_SQL as _E


def headline_words(hed: Column) -> Column:
    """The distinct runs of letters, of any script, in the lower-cased headline."""
    return F.array_distinct(F.regexp_extract_all(F.lower(hed), F.lit(r"(\p{L}+)"), 1))


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def headline_keywords_by_half(enriched: DataFrame) -> DataFrame:
    """``half, word, links, other_links, keyness`` for every half and word of its headlines.

    Keyness is the log-likelihood ratio of the word's share of the half's links
    against all other halves, negative where the word is rarer than there. A word
    counts once per link. Texts are reduced to (half, word) counts before any
    word is compared, so a word's window holds at most one row per half.
    """
    links = enriched.select("half", "hed", "url").distinct()
    words = links.select("half", F.explode(headline_words(F.col("hed"))).alias("word"))
    counts = words.groupBy("half", "word").agg(F.count(F.lit(1)).alias("links"))
    sizes = links.groupBy("half").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("other_size", F.sum("size").over(Window.partitionBy()) - F.col("size"))
    both = counts.withColumn("other_links", F.sum("links").over(Window.partitionBy("word")) - F.col("links"))
    share = (F.col("links") + F.col("other_links")) / (F.col("size") + F.col("other_size"))
    expected, other_expected = F.col("size") * share, F.col("other_size") * share
    ratio = 2 * (_surprise(F.col("links"), expected) + _surprise(F.col("other_links"), other_expected))
    signed = F.when(F.col("links") < expected, -ratio).otherwise(ratio)
    # Adding zero turns a rounded -0.0 into 0.0.
    keyness = F.round(signed, 3) + F.lit(0.0)
    return both.join(sizes, "half").select("half", "word", "links", "other_links", keyness.alias("keyness"))


# Reference SQL (DuckDB) over the view ``links``.
HEADLINE_KEYWORDS_BY_HALF_SQL = rf"""
WITH l AS (SELECT DISTINCT half, hed, url FROM ({_E})),
w AS (SELECT half, unnest(list_distinct(regexp_extract_all(lower(hed), '\p{{L}}+'))) AS word FROM l),
c AS (SELECT half, word, count(*) AS a FROM w GROUP BY ALL),
n AS (SELECT half, count(*) AS n FROM l GROUP BY half),
x AS (SELECT c.half, word, a, CAST(sum(a) OVER (PARTITION BY word) AS BIGINT) - a AS b, n AS an,
             (SELECT sum(n) FROM n) - n AS bn FROM c JOIN n USING (half)),
e AS (SELECT *, an * (a + b) / (an + bn) AS ea, bn * (a + b) / (an + bn) AS eb FROM x)
SELECT half, word, a AS links, b AS other_links,
       round(2 * (a * ln(a / ea) + CASE WHEN b > 0 THEN b * ln(b / eb) ELSE 0 END) * CASE WHEN a < ea THEN -1 ELSE 1 END, 3) + 0.0 AS keyness
FROM e"""
