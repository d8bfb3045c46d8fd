"""Word shares of sources against plain counting; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from linkscope.llm import source_divergence
from linkscope.llm.source_divergence import block_divergence, divergence, terms

DOCS = "doc_id long, text string, lang string, source string, value long"


def expected(docs):
    words, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in found]
        words[lang, source].update(found)
        seen[lang].update(set(found))
        groups.add((lang, source))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= 30]
        sources = sorted(s for at, s in groups if at == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        whole = shares(sum((words[lang, s] for s in sources), Counter()))
        part = {s: shares(words[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(part[s][t] - part[o][t]) for t in kept), o) for o in sources if o != s]
            more = [(whole[t] - part[s][t], t) for t in kept if words[lang, s][t] and part[s][t] > whole[t]]
            for name, found in (("pair", pairs), ("term", more)):
                ranked = enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())), 1)
                out |= {(lang, s, name, item, -value, rank) for rank, (value, item) in ranked if name == "pair" or rank <= 50}
    return out


def test_shares_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 64)
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("a", "B", "é", "中", "É", "x\x7fy") for b in "abcdefghijklmnopqrstuvwxyzABCDéΣ"]
    text = lambda k: "".join(rng.choice(vocabulary[: int(len(vocabulary) * rng.random() ** k) + 1]) + rng.choice(" \n.9_") for _ in range(rng.randint(0, 120)))
    docs = [(text(k), "en", f"s{k}") for k in (1, 2, 3) for _ in range(80)] + [(text(1), None, rng.choice([None, "", "b"])) for _ in range(50)]
    docs += [(None, "en", "empty"), ("", "en", "é"), ("few words", "de", "a"), (None, "de", "b"), ("alone", "fr", None)] + [("s0 " * 5000, "en", "hot")] * 3
    rows = spark.createDataFrame([(None, *d, 1) for d in docs], DOCS)
    found = [tuple(r) for r in divergence(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(docs)
    assert divergence(rows.limit(0)).count() == 0


def test_terms_end_at_digits_and_signs():
    assert terms("Don't É1x_Ÿ\x00中文") == [w.encode() for w in ("don", "t", "É", "x", "Ÿ", "中文")]


def test_a_block_without_words_has_equal_sources():
    assert list(block_divergence([("a", "", 0, 1), ("b", "", 0, 1)])) == [("a", "b", 0), ("b", "a", 0)]
