"""Fast encoding of whole texts with a ``tokenizers`` file, word by word.

Byte-level BPE encodes each match of its split pattern on its own, and no
match runs on from a non-space character into white space.  A text may
therefore be cut before any white space that follows a non-space character,
the pieces encoded separately and the ids joined: the result equals encoding
the whole text.  Words repeat, so a worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# White space to Python or Unicode that some split patterns treat otherwise.
# Texts are never cut beside these characters.
ODD_SPACE = "\x1c-\x1f\x85\xa0 ᠎ -     　"
_PIECES = re.compile(rf"\s*\S+(?:[{ODD_SPACE}]\s*\S*)*|\s+")
_SPACE_BEFORE_SPACE = re.compile(rf"[\s{ODD_SPACE}] ")
_SEPARATORS = re.compile("[\x1c-\x1f]")
KEPT_WORDS = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Ids(dict):
    """Ids of ``lead`` + word, packed; computed on first use and kept up to a limit."""

    def __init__(self, encoder: WordEncoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and self.encoder.is_letters(word[:-1]):
            ids = self[word[:-1]] + self.encoder.plain[word[-1]]
        else:
            ids = self.encoder.pack(self.lead + word)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to packed little-endian ids of ``width`` bytes (2 or 4)."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.keeps_space = bool(self._encode(" "))
        self.folds_case = self._encode("A") == self._encode("a")
        self.plain, self.spaced = _Ids(self, ""), _Ids(self, " ")

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def is_letters(self, word: str) -> bool:
        """Whether the tokenizer sees letters alone; some, like a capital dotted I, turn into a letter and a mark."""
        return word.isalpha() and (word.isascii() or self.tokenizer.normalizer is None or self.tokenizer.normalizer.normalize_str(word).isalpha())

    def pack(self, text: str) -> bytes:
        word = text[1:] if text[:1] == " " else text
        if word.isascii() and word.isalpha():
            # A run of ASCII letters is one match and its own byte-level form, where "Ġ" is a space.
            form = ("Ġ" if self.keeps_space and word is not text else "") + (word.lower() if self.folds_case else word)
            ids = [token.id for token in self.tokenizer.model.tokenize(form)]
        else:
            ids = self._encode(text)
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        """Packed ids of the whole text; a missing text counts as empty."""
        if not text:
            return b""
        if not self.keeps_space:
            return self.pack(text) if _SEPARATORS.search(text) else b"".join(map(self.plain.__getitem__, text.split()))
        if _SPACE_BEFORE_SPACE.search(text):
            return b"".join(map(self.plain.__getitem__, _PIECES.findall(text)))
        first, *rest = text.split(" ")
        return (self.plain[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder per tokenizer in each Python worker, shared by its tasks."""
    return WordEncoder(spec)
