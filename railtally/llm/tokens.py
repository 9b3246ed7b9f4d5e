"""Token ids of whole texts from a word-based BPE vocabulary file."""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WORD_BPE_FILE = "word_bpe_49k.json"
# Punctuation that always forms a token of its own after a word (no apostrophe: "'s" is a token).
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def default_vocabulary() -> str:
    """The word BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for
    themselves, the others take the code points from 256 on, in order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


class WordIds(dict):
    """Ids of each space-separated word as little-endian 32-bit bytes, remembered up to a bound.

    The vocabulary's tokens never span white space, so a text's ids are those of its words in a
    row. Plain words with trailing punctuation go straight to the BPE model; everything else
    takes the tokenizer's full path.
    """

    def __init__(self, path: str, max_words: int = 700_000):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(PUNCTUATION)
        if "<|" in word or "Σ" in word:  # special tokens; a letter whose lower case depends on context
            ids = self._encode(word)
        elif core != word and core[-1:].lower()[-1:].isalnum():  # "İ" ends in a mark in lower case
            ids = self[core] + self[word[len(core):]]
        elif word != (lower := word.lower()):
            ids = self[lower]
        elif word.isalpha() and unicodedata.is_normalized("NFC", word):
            ids = self._pack([t.id for t in self.tokenizer.model.tokenize(
                word.encode().decode("latin-1").translate(self.letters))])
        else:
            ids = self._encode(word)
        if len(self) < self.max_words:
            self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        return self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One word memory per Python worker and vocabulary."""
    return WordIds(path)
