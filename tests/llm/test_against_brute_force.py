"""Corpus operators against plain Python on odd texts, which are made up for the tests."""

import math
import random
import re
import zlib
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import apply_near_duplicates
from linkscope.llm.chat_format import chat_digest
from linkscope.llm.encoding import encoder, tokenizer_path
from linkscope.llm.packing import pack
from linkscope.llm.quality_classifier import fit, score_texts, text_statistics
from linkscope.llm.quality_rules import rate_documents
from linkscope.llm.token_records import frame, read_at, read_files, write_records

BIG = (1 << 60) + 1
ODD_TEXTS = [None, "", " \n\n ", "é" * 70_000, "one two\n" * 9_000 + "a" * 66_000, "<|endoftext|> Été 中文 \x00", "one two three four five"]
SCHEMA = "doc_id long, text string, lang string, source string, kept_id long"


def docs(spark, texts):
    """Documents with large ids, one of them without an id, and a column that operators might use themselves."""
    return spark.createDataFrame([(BIG + i if i != 4 else None, t, "en", None, i) for i, t in enumerate(texts)], SCHEMA).coalesce(1)


def test_records_are_read_back_whole_and_by_offset(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    expected, start = [], 0
    for i in [None, *(BIG + i for i in range(len(ODD_TEXTS)) if i != 4)]:
        ids = np.append(encoder(path).whole(ODD_TEXTS[4 if i is None else i - BIG] or ""), 2).astype("<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    index = write_records(docs(spark, ODD_TEXTS), str(tmp_path / "records"), path).orderBy("part", "offset").collect()
    assert len({r.file for r in index}) == 1 and [r.doc_id for r in index] == [e[0] for e in expected]
    files = spark.createDataFrame([(index[0].file, 0)], "file string, start long")
    assert [tuple(r) for r in read_files(files).collect()] == expected
    shuffled = random.Random(1).sample(list(zip(index, expected)), len(index))
    found = list(read_at((r.file, r.offset) for r, _ in shuffled))
    assert [(i, zlib.crc32(ids.astype("<u4").tobytes())) for i, ids in found] == [(e[0], e[3]) for _, e in shuffled]
    assert write_records(docs(spark, []), str(tmp_path / "none"), path).count() == 0


def test_an_id_too_wide_for_its_record_is_refused():
    with pytest.raises(ValueError, match="70000 needs more than 2 bytes"):
        frame(1, np.array([1, 70000], "<u4"), 2)
    assert len(frame(1, np.array([1, 70000], "<u4"), 4)) == 28


def test_packed_pieces_carry_their_place_and_checksum(spark):
    path, capacity = tokenizer_path("word_bpe_49k.json"), 100
    made = docs(spark, [*ODD_TEXTS, *(f"word {i} " * (i % 60) for i in range(90))])
    texts = {r.doc_id: r.text for r in made.collect()}
    for doc_id, pieces in groupby(sorted(pack(made, path, capacity).collect(), key=lambda r: (str(r.doc_id), r.piece)), lambda r: r.doc_id):
        ids = np.append(encoder(path).whole(texts[doc_id] or ""), 0).astype("<u4")
        cuts = [ids[at : at + capacity] for at in range(0, len(ids), capacity)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (k, k * capacity, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cuts)
        ]


def test_word_and_repetition_counts(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS[:3], *("".join(rng.choice(["a ", "b ", "é#", "c\n", "\t", "a b c d e f g h\n", " ", "|>\x0b"]) for _ in range(n)) for n in range(1, 80))]
    for r in rate_documents(docs(spark, texts).withColumn("doc_id", F.col("kept_id"))).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_chat_hashes_and_loss_mask(spark):
    rng = random.Random(4)
    parts = ["</turn>", "</part>", "###", "\\", r"\h", "\n", ": ", "é", "assistant"]
    turns = [(c, t, rng.choice(["user", "assistant", "a: b"]), "".join(rng.choices(parts, k=rng.randint(0, 6)))) for c in range(40) for t in range(c % 7 + 1)]
    rows = spark.createDataFrame(random.Random(5).sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    hashed = lambda text: sha256(text.encode()).hexdigest()
    expected = set()
    for conv_id, own in groupby(turns, lambda t: t[0]):
        own = list(own)
        loss = "".join(text for *_, role, text in own if role == "assistant")
        expected.add((conv_id, len(own), hashed("".join(f"{role}\n{text}\n" for *_, role, text in own)), len(loss), hashed(loss)))
    assert {tuple(r)[:5] for r in chat_digest(rows).collect()} == expected


def test_quality_scores_are_log_density_differences(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["plain", "words", "Here", "and", "there\n"], k=rng.randint(5, 80))) + "#" * (k * rng.randint(0, 9)) for k in (0, 1) for _ in range(60)]
    labelled = docs(spark, texts).withColumn("quality", (F.col("kept_id") < 60).cast("int"))
    x = np.array([text_statistics(t) for t in texts])
    density = []
    for rows in (x[60:], x[:60]):
        covariance = np.cov(rows.T, bias=True)
        shrunk = 0.98 * covariance + 0.02 * np.diag(np.diag(covariance) + 1e-3) + 1e-4 * np.eye(x.shape[1])
        apart = x - rows.mean(axis=0)
        density.append(-0.5 * (np.einsum("ij,jk,ik->i", apart, np.linalg.inv(shrunk), apart) + np.linalg.slogdet(shrunk)[1]))
    expected = [1 / (1 + math.exp(min(700, a - b))) for a, b in zip(*density)]
    found = score_texts(labelled.withColumn("doc_id", F.col("kept_id")), fit(labelled)).orderBy("doc_id").collect()
    assert [r.score for r in found] == pytest.approx(expected, abs=1e-6)


def test_near_duplicate_stage_allows_any_further_column(spark):
    kept = apply_near_duplicates(spark, docs(spark, ["a b c d e f", "a b c d e f", "other words here"]), "")
    assert sorted(r.text for r in kept.collect()) == ["a b c d e f", "other words here"] and "kept_id" in kept.columns
