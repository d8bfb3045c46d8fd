"""A merge tokenizer compiled to a deterministic transducer that counts tokens.

Merging has two properties that make it a finite-state job. A row of tokens is
what merging gives exactly if every two neighbours stay apart when merged on
their own, and cutting the last token off leaves what merging gives for the rest.
So each prefix of a word has one last token, and all that later characters can
depend on are the places where a longer token may have begun: the text since
then, the token before it and how many tokens came after it. That is a state.

A transition reads one character and carries the change in the number of tokens.
States are compiled when a word first reaches them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

from linkscope.llm.encoding import KEPT_UNITS, TEXTS_PER_CALL, UnitEncoder, encoder

#: A begun token: its text so far, the token before it, and the tokens there less those up to here.
Begun = tuple[str, str, int]
#: A compiled transition holds its next state above these bits and its change in tokens, made positive, in them.
CHANGE_BITS, CHARACTER_BITS = 12, 21
NO_CHANGE = 1 << CHANGE_BITS - 1
#: With so many transitions compiled, all are given up and compiling starts anew.
KEPT_TRANSITIONS = 4_000_000


class CountingTransducer:
    """Counts the tokens that merging gives for single words, written in the characters of the vocabulary."""

    def __init__(self, tokens: UnitEncoder):
        tokenizer = tokens.tokenizer
        self.merge = tokens.merge
        self.tokens = tokenizer.get_vocab(with_added_tokens=False)
        self.beginnings = {token[:n] for token in self.tokens for n in range(1, len(token))}
        self.apart: dict[tuple[str, str], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = (("", "", 0),)
        self.numbers: dict[tuple[Begun, ...], int] = {start: 0}
        self.states = [start]
        self.transitions: dict[int, int] = {}

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether merging both leaves them as they are; ``before`` is empty at the start of a word."""
        found = self.apart.get((before, token))
        if found is None:
            parts = [t.value for t in self.merge(before + token)]
            found = self.apart[before, token] = parts == ([before, token] if before else [token])
        return found

    def _compile(self, state: int, character: str) -> int:
        """Add the transition of ``state`` on ``character``, and the state it leads to."""
        begun, last, count = [], "", 0
        for text, before, tokens in self.states[state]:
            text += character
            if not last and text in self.tokens and self._stay_apart(before, text):
                last, count = text, tokens + 1
            if text in self.beginnings:
                begun.append((text, before, tokens))
        reached = (*((text, before, tokens - count) for text, before, tokens in begun), ("", last, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        edge = number << CHANGE_BITS | count + NO_CHANGE
        self.transitions[state << CHARACTER_BITS | ord(character)] = edge
        return edge

    def count(self, words: Iterable[str]) -> list[int]:
        """The number of tokens of every word."""
        counts = []
        for word in words:
            if len(self.transitions) > KEPT_TRANSITIONS:
                self._forget()
                self.apart.clear()
            known, state, count = self.transitions.get, 0, 0
            for character in word:
                edge = known(state << CHARACTER_BITS | ord(character)) or self._compile(state, character)
                state = edge >> CHANGE_BITS
                count += (edge & (1 << CHANGE_BITS) - 1) - NO_CHANGE
            counts.append(count)
        return counts


class TokenCounter:
    """Counts the tokens of texts unit by unit and remembers a bounded number of units."""

    def __init__(self, path: str):
        self.encoder = encoder(path)
        self.transducer = CountingTransducer(self.encoder)
        self.split = self.encoder.tokenizer.pre_tokenizer.pre_tokenize_str
        #: Files that change texts or mark the ends of words have no transducer; the library counts for them.
        self.compiles = self.encoder.keeps_space and not self.encoder.tokenizer.model.end_of_word_suffix
        self.known: dict[str, int] = {}

    def _learn(self, unit: str) -> int:
        if not self.compiles or any(token in unit for token in self.encoder.special):
            return len(self.encoder.whole(unit))
        words = self.encoder.pieces(unit) or (word for word, _ in self.split(unit))
        return sum(self.transducer.count(words))

    def count(self, texts: Iterable[str]) -> Iterator[int]:
        """The number of tokens of every text."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_PER_CALL)):
            parts = [self.encoder.units(text) for text in some]
            new = set().union(*parts).difference(self.known)
            self.known.update((unit, self._learn(unit)) for unit in new)
            for units in parts:
                yield sum(map(self.known.__getitem__, units))
            if len(self.known) > KEPT_UNITS:
                for unit in new:
                    del self.known[unit]


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """This process's counter for a tokenizer file, kept for later tasks."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]
