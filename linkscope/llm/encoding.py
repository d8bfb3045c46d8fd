"""Token ids of many texts, exactly as the tokenizers library gives them, with reuse across texts.

Byte-level and word-level BPE never merge across the start of a white-space run
that follows a visible character. A text is cut there into units (white space
plus the word after it), and a unit's ids are computed by the library once and
then reused.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

_UNITS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
#: Other white space next to a space or line feed belongs to the same run; such texts are encoded whole.
_MIXED_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0 ᠎ -‏ -  -⁤　﻿][ \n]").search

#: Byte-level vocabularies write every byte as one visible character: visible Latin-1 characters
#: stand for themselves, the other bytes are numbered from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _as_bytes(piece: str) -> str:
    return piece.encode("utf-8").decode("latin-1").translate(_BYTE_CHARACTERS)


#: Units kept per process; the first to come are mostly the frequent ones, so those stay.
KEPT_UNITS = 800_000
#: Texts whose unknown units are encoded in one call.
TEXTS_PER_CALL = 200


class UnitEncoder:
    """Encodes texts with one tokenizer file and remembers a bounded number of units."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [token.content for token in added.values()]
        #: A special token always stands alone, so it can separate units within one call.
        self.fence_id, fence = next(iter(added.items()))
        self.fence = fence.content
        self.known: dict[str, bytes] = {}
        self.merge = self.tokenizer.model.tokenize
        #: Word-level files drop white space and case before they merge; byte-level ones keep both.
        self.keeps_space = self.tokenizer.normalizer is None

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def units(self, text: str) -> list[str]:
        """Parts of ``text`` that can be encoded on their own; their ids joined are the text's."""
        return [text] if _MIXED_SPACE(text) else _UNITS(text)

    def pieces(self, unit: str) -> tuple[str, ...] | None:
        """What the library merges for a plain word with closing punctuation; None for other units.

        Splitting is most of the library's cost for a new word, and such units
        need none: the word is one piece and the punctuation another.
        """
        body = unit.lstrip(" \n")
        lead = unit[: len(unit) - len(body)]
        word = body.rstrip(".,;:!?#$%&*")
        if not self.keeps_space:
            word, lead = word.lower(), ""
        if lead not in ("", " ", "\n") or not word.isalpha() or not is_normalized("NFC", word) or "\u03c3" in word or "\u03c2" in word:
            return None
        if lead == "\n":
            return "\u010a", _as_bytes(word), body[len(word) :]
        return _as_bytes(lead + word), body[len(word) :]

    def _learn(self, units: list[str]) -> None:
        others = []
        for unit in units:
            if pieces := self.pieces(unit):
                self.known[unit] = array("I", [t.id for p in pieces if p for t in self.merge(p)]).tobytes()
            else:
                others.append(unit)
        plain = [u for u in others if not any(s in u for s in self.special)]
        self.known.update((u, self.whole(u).tobytes()) for u in set(others).difference(plain))
        ids = self.whole(self.fence.join(plain))
        ends = [*(np.flatnonzero(ids == self.fence_id) * 4).tolist(), 4 * len(ids)]
        raw, start = ids.tobytes(), 0
        for unit, end in zip(plain, ends, strict=False):
            self.known[unit] = raw[start:end]
            start = end + 4

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of every text as little-endian 32-bit integers; none for NULL."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_PER_CALL)):
            parts = [self.units(text or "") for text in some]
            new = list(set().union(*parts).difference(self.known))
            self._learn(new)
            for units in parts:
                yield b"".join(map(self.known.__getitem__, units))
            if len(self.known) > KEPT_UNITS:
                for unit in new:
                    del self.known[unit]


_encoders: dict[str, UnitEncoder] = {}


def encoder(path: str) -> UnitEncoder:
    """This process's encoder for a tokenizer file, kept for later tasks."""
    if path not in _encoders:
        _encoders[path] = UnitEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
