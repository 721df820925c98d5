"""Token ids of whole texts, word by word.

The tokenizer drops white space and never joins characters across it, so a
text's ids are those of its words in order.  Words repeat, so each task keeps
the ids of the words it has met.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from .texts import KnownWords, Words

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: A task forgets its words once it knows this many.
KNOWN_WORDS = 1_000_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 49k word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


#: How the vocabulary's own tokenizer cuts lower-case text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Pieces of these characters have no special tokens, no combining marks and one lower-case form.
_PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]+")
_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"

class Encoder:
    """Encodes texts and ends each with ``end_id``."""

    def __init__(self, vocabulary: str, end_id: int = END_ID):
        """``vocabulary`` is the content of the tokenizer's JSON file."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(vocabulary), end_id
        steps = json.loads(vocabulary)["pre_tokenizer"].get("pretokenizers", [{}])
        self.plain = steps[0].get("pattern") == {"Regex": PIECES}
        self.cut, self.tokenize = regex.compile(PIECES).findall, self.tokenizer.model.tokenize
        # The model reads UTF-8 bytes as characters of its own.
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS} if self.plain else {}
        self._forget()

    def _forget(self) -> None:
        self.index = KnownWords(taken=1)  # 0 is the end of a text
        self.ids, self.n_ids = np.empty(1 << 16, np.uint32), 0
        self.begin, self.length = np.empty(1 << 15, np.int64), np.empty(1 << 15, np.int64)
        self._store(0, [[self.end_id]])

    def _store(self, at: int, found: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        while self.n_ids + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while at + len(found) > len(self.begin):
            self.begin = np.concatenate([self.begin, np.empty_like(self.begin)])
            self.length = np.concatenate([self.length, np.empty_like(self.length)])
        self.ids[self.n_ids : self.n_ids + len(flat)] = flat
        self.length[at : at + len(found)] = lengths
        self.begin[at : at + len(found)] = self.n_ids + np.cumsum(lengths) - lengths
        self.n_ids += len(flat)

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self.plain and text.isascii() and text.isalpha():
            return [t.id for t in self.tokenize(text.lower())]
        if self.plain and _PLAIN.fullmatch(text):
            return [t.id for piece in self.cut(text.lower()) for t in self.tokenize(piece.translate(self.spelling))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's number of ids."""
        if len(self.index) > KNOWN_WORDS:
            self._forget()
        if self.plain and b"<|" not in words.data.tobytes():  # else there may be special tokens
            words = words.pieces()
        n_texts, known = len(words.counts), len(self.index)
        at, new = self.index.number(words)
        self._store(known, [self._encode_word(words.word(i)) for i in new])
        sequence = np.zeros(len(words) + n_texts, np.int64)
        sequence[np.arange(len(words)) + words.text_of] = at
        lengths = self.length[sequence]
        stops = np.cumsum(lengths)
        ids = self.ids[np.arange(stops[-1] if len(stops) else 0) + np.repeat(self.begin[sequence] - stops + lengths, lengths)]
        return ids, np.diff(stops[words.first[1:] + np.arange(n_texts)], prepend=0)


@lru_cache(1)
def encoder(vocabulary: str, end_id: int = END_ID) -> Encoder:
    """The Python worker's encoder, which later tasks find with the words it knows."""
    return Encoder(vocabulary, end_id)


def read_vocabulary(path: str | None = None) -> str:
    """The content of the tokenizer's file, to hand to the tasks."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return f.read()


def id_type(vocabulary: str) -> str:
    """The narrowest little-endian unsigned numpy type that holds every id."""
    return "<u2" if encoder(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
