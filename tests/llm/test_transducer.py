"""Token counts of the transducer against the library, on texts made up for the tests."""

import random

import pytest

from linkscope.llm import transducer
from linkscope.llm.encoding import encoder, tokenizer_path

PARTS = [" ", "   ", "\n", "\t", "\xa0", "é", "B", "'s", "123456", "!", "=====", "<|endoftext|>", "中", "Σ", "antidis", "ing", "\x00"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("kept", [50, 4_000_000])
def test_counts_equal_the_library(monkeypatch, name, kept):
    """With few transitions kept, the transducer is given up and compiled anew again and again."""
    monkeypatch.setattr(transducer, "KEPT_TRANSITIONS", kept)
    rng = random.Random(8)
    texts = ["", "a" * 30_000, *("".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(2000))]
    path = tokenizer_path(name)
    expected = [len(encoder(path).whole(text)) for text in texts]
    assert list(transducer.TokenCounter(path).count(texts)) == expected


def test_states_are_shared_between_words():
    """Words that end alike lead to the same states, so there are fewer of them than prefixes."""
    rng = random.Random(9)
    words = {"".join(rng.choices(["the", "er", "in", "on", "wh", "ou"], k=8)) for _ in range(3000)}
    compiled = transducer.CountingTransducer(encoder(tokenizer_path("byte_bpe_50k.json")))
    compiled.count(words)
    assert 3 * len(compiled.states) < len({word[:n] for word in words for n in range(len(word))})
