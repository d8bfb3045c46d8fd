"""Proofs against a plain recursive tree; the rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linkscope.llm.merkle_manifest import leaf_digest, missing_nodes, prove

ROWS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests):
    """The root, and for each leaf the siblings on its way up."""
    paths, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    paths[leaf] += [digests[j] for j in run if j != i]
        digests = [digest("".join(digests[i] for i in run)) for run in runs]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
    return digests[0], paths


def expected(rows):
    named = {}
    for row in rows:
        leaf = digest("".join(map(field, row[:5])))
        named.setdefault(row[1], []).append((row[0] is not None, row[0], leaf))
    sources = sorted(named, key=lambda s: (s is not None, (s or "").encode()))
    subroots, inner = zip(*(tree([leaf for *_, leaf in sorted(named[s])]) for s in sources))
    root, outer = tree(list(subroots))
    return sorted(
        (str(doc_id), leaf, subroot, root, digest("".join([*steps, *above])))
        for s, subroot, paths, above in zip(sources, subroots, inner, outer)
        for (_, doc_id, leaf), steps in zip(sorted(named[s]), paths)
    )


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "a": 28, "é": 3, "B": 4, "b": 9, "hot": 100}
    rows = [((1 << 60) + 7 * i % 101, s, None, i, f"é\n{i}\n") for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "en", None, None), (5, "a", "en", 0, ""), (5, "a", "en", 0, ""), (5, "a", "en", 0, "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], ROWS)
    odd = F.col("n_chars") % 2 == 1
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), F.when(odd, leaf_digest(text=F.lit("other"))).alias("shown"))
    found = prove(leaves, levels).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, digest("".join(r.siblings))) for r in found) == expected(rows)
    assert sum(r.folded_root != r.root for r in found) == sum((r[3] or 0) % 2 for r in rows)
    one = prove(leaves.where("source IS NULL")).collect()
    assert [(r.leaf, r.siblings) for r in one] == [(one[0].root, [])]
    assert prove(leaves.limit(0)).count() == 0


def test_a_shared_proof_asks_for_each_missing_node_once():
    assert sorted(missing_nodes({3, 4}, 12)) == [(0, 5), (1, 0), (1, 2), (2, 1)]
    assert list(missing_nodes(set(range(12)), 12)) == []
