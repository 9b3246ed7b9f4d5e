"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from railtally.llm.tokens import PUNCTUATION, byte_letters

BYTE_BPE_FILE = "byte_bpe_50k.json"
# A space between two characters that are not white space always starts a token.
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


class _Words(dict):
    """Ids of words that all follow the same character (`lead`), which their first token includes.

    A word that begins with white space, or an empty one, maps to None: what it encodes to depends
    on the white space around it.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, max_words: int, plain: _Words | None = None):
        super().__init__()
        self.tokenizer, self.lead, self.max_words = tokenizer, lead, max_words
        self.plain = self if plain is None else plain  # words with nothing before them
        self.letters = byte_letters()
        self.line_break = self.encode("\n")

    def __missing__(self, word: str) -> bytes | None:
        core = word.rstrip(PUNCTUATION)
        if not word or word[0].isspace():
            ids = None
        elif "<|" in word:  # special tokens
            ids = self.encode(self.lead + word)
        elif "\n" in word:
            ids = self._lines(word)
        elif core != word and core[-1:].isalnum():
            ids = self[core] + self.plain[word[len(core):]]
        elif word.isalpha():
            letters = (self.lead + word).encode().decode("latin-1").translate(self.letters)
            ids = self.pack([t.id for t in self.tokenizer.model.tokenize(letters)])
        else:
            ids = self.encode(self.lead + word)
        if len(self) < self.max_words:
            self[word] = ids
        return ids

    def _lines(self, word: str) -> bytes:
        """A single line break between words is a token of its own."""
        first, *lines = word.split("\n")
        ids = [self.plain[line] for line in lines]
        if None in ids or any(line[-1].isspace() for line in (first, *lines)):
            return self.encode(self.lead + word)
        return self.line_break.join([self[first], *ids])

    def encode(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()


class ByteIds:
    """Ids of texts as little-endian 32-bit bytes.

    Tokens start at the space before a word and never reach into the next one, so the ids of a text
    are those of its words in a row. Words are encoded once and remembered up to a bound.
    """

    def __init__(self, path: str, max_words: int = 700_000):
        tokenizer = Tokenizer.from_file(path)
        self.size = tokenizer.get_vocab_size()
        self.plain = _Words(tokenizer, "", max_words // 2)
        self.spaced = _Words(tokenizer, " ", max_words, self.plain)

    def text_ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = [self.plain[first], *map(self.spaced.__getitem__, words)]
        if None not in ids:
            return b"".join(ids)
        first, *words = _SAFE_CUT.split(text)  # runs of white space stay with the word before them
        return b"".join([self.plain.encode(first), *(self.spaced[word[1:]] for word in words)])


@lru_cache(maxsize=1)
def byte_ids(path: str) -> ByteIds:
    """One word memory per Python worker and vocabulary."""
    return ByteIds(path)
