"""SentencePiece ids from a lattice of pieces, exactly as the model's own encoder gives them.

A word's lattice has an edge for every substring that is a piece. The encoder
merges by rank rather than by total score, so the path is found by a fold over
end positions that keeps, for every prefix, its last piece: the one whose join
with the piece before it is never merged across. Exactly one piece fits at each
end, and the prefixes' last pieces spell the path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from linkscope.llm.encoding import tokenizer_path
from linkscope.llm.tables import map_documents, read

SPACE = "▁"
#: No piece has a space after another character, so words are encoded on their own.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
KEPT = 800_000


class PieceLattice:
    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.pieces = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not special(i)}
        self.rank = {piece: -model.get_score(i) for piece, i in self.pieces.items()}
        self.spelling = {i: piece.replace(SPACE, " ").encode() for piece, i in self.pieces.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelling.update((i, bytes([b])) for b, i in enumerate(self.byte_ids))
        #: Length of the longest piece with these last three characters.
        self.reach: dict[str, int] = {}
        for piece in self.pieces:
            self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 0))
        self.growth: dict[str, list[tuple[float, str, str]] | None] = {}
        self.joins: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How a piece grows from characters: each merge's rank, and the first and last part before it.

        The last entry is the whole piece, with nothing left to merge; None if merging never makes it whole.
        """
        if piece not in self.growth:
            parts, steps = [*piece], []
            while len(parts) > 1:
                ranks = [self.rank.get(a + b, inf) for a, b in zip(parts, parts[1:], strict=False)]
                best = min(ranks)
                if best == inf:
                    break
                steps.append((best, parts[0], parts[-1]))
                at = ranks.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.growth[piece] = [*steps, (inf, piece, piece)] if len(parts) == 1 else None
        return self.growth[piece]

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best rank first, never joins parts across their border."""
        found = self.joins.get((left, right))
        if found is None:
            a, b = self._merges(left), self._merges(right)
            i = j = 0
            found = a is not None and b is not None
            while found:
                (rank_a, _, before), (rank_b, after, _) = a[i], b[j]
                across = self.rank.get(before + after, inf)
                if across < rank_a and across <= rank_b:
                    found = False
                elif rank_a == rank_b == inf:
                    break
                elif rank_a <= rank_b:
                    i += 1
                else:
                    j += 1
            if len(self.joins) < KEPT:
                self.joins[left, right] = found
        return found

    def _word(self, word: str) -> bytes:
        """Fold over end positions; characters outside the vocabulary are edges of their own."""
        last = [""]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.reach.get(word[max(0, end - 3) : end], 2)), end):
                piece = word[start:end]
                if (piece in self.pieces or end - start == 1) and (not start or self._stays_apart(last[start], piece)):
                    last.append(piece)
                    break
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        ids: list[int] = []
        for piece in reversed(path):
            ids += [self.pieces[piece]] if piece in self.pieces else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<i4")
        found = []
        for word in _WORDS(SPACE + text.replace(" ", SPACE)):
            ids = self.known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(self.known) < KEPT:
                    self.known[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts first."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_lattices: dict[str, PieceLattice] = {}


def lattice(path: str) -> PieceLattice:
    if path not in _lattices:
        _lattices[path] = PieceLattice(path)
    return _lattices[path]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, restored`` per row; ``restored`` tells if decoding gives the text again.

    NULL and empty texts have no ids; a NULL doc_id stays NULL. A text that holds U+2581 itself is read
    back with spaces there, as with the model's own decoder.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = lattice(model_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                ids = [pieces.encode(text) for text in some["text"]]
                same = [pieces.decode(i) == (text or "") for i, text in zip(ids, some["text"], strict=True)]
                yield pd.DataFrame({"doc_id": some["doc_id"], "n_tokens": list(map(len, ids)), "ids": ids, "restored": same})

    return map_documents(docs.select("doc_id", "text"), encode, "doc_id long, n_tokens long, ids array<int>, restored boolean")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 32,000-piece model and decode it again."""
    return encode_pieces(read(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
