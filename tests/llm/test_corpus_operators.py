"""The corpus operators against brute force on small texts, which are made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import apply_near_duplicates
from linkscope.llm.chat_format import chat_digest, format_chats, read_turns
from linkscope.llm.encoding import encoder, tokenizer_path
from linkscope.llm.line_dedup import drop_repeated_lines
from linkscope.llm.packing import pack, plan_bins
from linkscope.llm.piece_encoding import lattice
from linkscope.llm.quality_classifier import fit, score_texts
from linkscope.llm.quality_rules import rate_documents, source_fences
from linkscope.llm.token_counts import count_tokens
from linkscope.llm.top_k import quantised, search

DOCS = "doc_id long, text string, lang string, source string, kept boolean"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, True) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 5, 6, 7, 8, 9, 12, 40, 200)]
    near = []
    for text in base:
        words = text.split()
        for _ in range(4):
            words = [*words[:-1], prose(rng, 1)]
            near.append(" ".join(words))
    return [*base, *near, base[-1].upper(), None, "", " \n", base[-1]]


def test_pipeline_keeps_documents_without_id_and_one_of_repeated_rows(spark):
    rng = random.Random(6)
    first, second, third = (prose(rng, 40) for _ in range(3))
    rows = [(1, first), (1, first), (2, second), (None, second), (None, third), (None, third), (3, first)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r["doc_id"], r["text"]) for r in apply_near_duplicates(spark, made, "").collect())
    assert kept[:2] == [(1, first), (2, second)]
    assert [(i >= 1 << 62, text) for i, text in kept[2:]] == [(True, third)]


def test_token_counts_and_packing_cover_every_text(spark, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    lengths = [len(encoder(path).whole(t or "")) for t in texts]
    counted = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs(spark, texts), path).collect()}
    assert counted == dict(enumerate(lengths))
    packed = pack(docs(spark, texts), path, 64).toPandas()
    assert packed.groupby("doc_id")["length"].sum().to_dict() == {i: n + 1 for i, n in enumerate(lengths)}
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["length"].sum() <= 64
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]


def test_bins_use_every_piece_once():
    rng = np.random.default_rng(1)
    for _ in range(50):
        counts = rng.integers(0, 6, 33)
        counts[0] = 0
        used = np.zeros_like(counts)
        for mix, times in plan_bins(counts):
            assert sum(mix) <= 32
            np.add.at(used, list(mix), times)
        assert used.tolist() == counts.tolist()


def test_unit_encoding_equals_the_library():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\xa0", "é", "B", "'s", "12", "!", "<|endoftext|>", "中", "Σ", "word", "▁"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 10))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokens = encoder(tokenizer_path(name))
        assert [t for t, ids in zip(made, tokens.encode(made), strict=True) if ids != tokens.whole(t).tobytes()] == []
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    assert [t for t in made if lattice(path).encode(t).tolist() != model.encode(t)] == []


def test_chats_are_read_back(spark):
    turns = [(1, 0, "user", r"\### a: </turn>"), (1, 1, "user", "x</part>\\"), (1, 2, "assistant", None), (2, 0, None, "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = format_chats(rows).select("conv_id", F.explode(read_turns(F.col("formatted")))).select("conv_id", "col.*")
    assert sorted(map(tuple, read.collect())) == sorted((c, r or "", t or "") for c, _, r, t in turns)
    assert chat_digest(rows.limit(0)).count() == 0


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(9)
    passage, other = prose(rng, 60), prose(rng, 60)
    made = [f"one\n{passage}\nend", f"{other}\n{passage}", passage, "one\nend", None]
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs(spark, made)).collect()}
    assert kept == {0: made[0], 1: other, 2: "", 3: made[3], 4: None}


@pytest.mark.parametrize("n_lines, n_words", [(10, 30), (3, 40), (2, 25), (5, 10), (6, 10), (60, 1)])
def test_line_dedup_cuts_whole_passages_of_several_lines(spark, n_lines, n_words):
    rng = random.Random(n_lines)
    passage = "\n".join(prose(rng, n_words) for _ in range(n_lines))
    around = [(prose(rng, 8), prose(rng, 12)) for _ in range(8)]
    made = [f"{before}\n{passage}\n{after}" for before, after in around]
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs(spark, made)).collect()}
    assert kept == {0: made[0]} | {i: "\n".join(around[i]) for i in range(1, 8)}


def test_line_dedup_keeps_one_copy_of_a_line_repeated_in_place(spark):
    line = prose(random.Random(3), 10)
    made = ["\n".join([line] * 20), f"{line}\nend"]
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs(spark, made)).collect()}
    assert kept == {0: f"{line}\n{line}", 1: made[1]}


def test_quality_rules_and_classifier_reject_symbols(spark):
    rng = random.Random(4)
    clean = [prose(rng, 60) for _ in range(40)]
    junk = [t.replace(" ", "### ") for t in clean[:6]]
    rated = {r["doc_id"]: r["kept"] for r in rate_documents(docs(spark, [*clean, *junk, None, "a b"])).collect()}
    assert rated == {i: i < 40 for i in range(48)}
    labelled = docs(spark, [*clean, *junk]).withColumn("quality", (F.col("doc_id") < 40).cast("int"))
    scores = score_texts(docs(spark, [*clean, *junk, None]), fit(labelled)).toPandas()
    assert scores["predicted"].tolist()[:46] == [1] * 40 + [0] * 6
    assert scores["score"].between(0, 1).all()


def test_quality_fences_move_smoothly_as_a_source_grows(spark):
    def fence(n_clean):
        n_symbols = F.when(F.col("id") < n_clean, 0).otherwise(F.col("id") % 2 * 20)
        made = spark.range(n_clean + 1000).select(
            F.lit("en").alias("lang"), F.when(F.col("id") < n_clean, "clean").otherwise("hot").alias("source"),
            F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), n_symbols.alias("n_symbols"),
            F.lit(0).alias("n_upper"), F.lit(0).alias("n_repeat_words"),
        )
        return source_fences(made).where("of_source = 'clean'").first()["max_symbol_rate"]

    few, below, at, many = map(fence, (2, 199, 200, 20000))
    assert few > below >= at > many
    assert below - at < 0.02


def test_top_k_is_exact_and_leaves_out_bad_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(60)]
    rows += [(60, rows[3][1]), (61, None), (62, [1.0, None]), (63, [math.nan] * 6)]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:61]}
    found = search(vectors, vectors.where("vec_id % 20 = 0"), 3).orderBy("query_id", "rank").collect()
    expected = []
    for q in (0, 20, 40, 60):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:3])]
    assert [tuple(r) for r in found] == expected
