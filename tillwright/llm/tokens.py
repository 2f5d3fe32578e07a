"""Token ids from tokenizer files, with the words a worker has already seen looked up instead of encoded again."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# White space other than single spaces and line ends between words: what it turns into depends on its surroundings.
UNUSUAL_SPACE = re.compile(r"[\t\r\v\f\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 40


class WordEncoder(dict):
    """Encodes texts with a tokenizer of the tokenizers library, without adding special tokens.

    Texts are encoded word by word, and a word once while it is remembered; this dictionary holds the
    ids.  That is exact where single spaces and line ends part the words, as no token spans those;
    other texts are encoded whole.  Plain Latin words go straight to the tokenizer's model, in the form
    its own first steps give single letters.  The number of remembered words is bounded.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.lead = self._form(" a")[:-1]
        letters = {c: self._form(chr(c)) for c in range(0x250) if chr(c).isalpha()}
        self.letters = {c: letters.get(c) or " " for c in range(0x250)}
        self.ends = {c: self._whole(c) for c in ".,\n"}

    def _form(self, text: str) -> str:
        """What the model is given for a short text; empty when it is not one piece."""
        normalizer = self.tokenizer.normalizer
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        return pieces[0][0] if len(pieces) == 1 else ""

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: str, lead: str, before: str) -> bytes:
        if word.isalpha() and max(word) < "ɐ" and " " not in (plain := word.translate(self.letters)):
            return np.array([t.id for t in self.tokenizer.model.tokenize(lead + plain)], self.dtype).tobytes()
        return self._whole(before + word)

    def __missing__(self, word: str) -> bytes:
        """Ids of a word with the space before it, or with the line end that it begins with."""
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.ends[word[-1]]
        elif word[:1] == "\n":
            ids = self.ends["\n"] + self._word(word[1:], "", "") if word[1:].isalpha() else self._whole(word)
        else:
            ids = self._word(word, self.lead, " ")
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of one text as little-endian integers of ``dtype``."""
        if "  " in text or " \n" in text or "\n " in text or "\n\n" in text or text[-1:] in ("\n", " ") \
                or text[:1] in ("\n", " ") or UNUSUAL_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept while its worker process lives."""
    return WordEncoder(path)
