"""Fast encoding with tokenizers that lower-case a text and end every word with a mark.

Such a tokenizer drops white space and merges each word or sign on its own, so the ids of a
text are those of its words in a row. An encoder keeps the ids of words that it has seen and
hands only new ones to the vocabulary. Texts with characters for which the split below might
differ from the tokenizer's own go through the whole tokenizer.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from starling.llm.bpe import byte_characters

#: Words whose ids one task keeps; when they are that many it starts anew.
KNOWN_WORDS = 1_000_000

#: How these tokenizers split a lower-cased text.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_LETTERS = "a-zß-öø-ÿĀ-įı-ſ"
_WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")
#: A character outside the set for which _WORDS is sure to split as SPLIT_PATTERN does; capital dotted I is one.
_UNUSUAL = re.compile(r"[^\t\n\r -~À-ÖØ-öø-įı-ſ¡¿«»‘’“”–—…€£§°]")


class WordEncoder(dict[str, bytes]):
    """Encodes texts with one tokenizer; maps each word seen to its ids."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab().values(), default=0) < 1 << 16 else "<u4")
        self.letters = byte_characters()
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.by_word = (
            normalizers == _NORMALIZERS
            and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["pattern"].get("Regex") == SPLIT_PATTERN
            and not steps[1]["add_prefix_space"]
            and not steps[1]["use_regex"]
        )

    def __missing__(self, word: str) -> bytes:
        spelled = word if word.isascii() else "".join(self.letters[b] for b in word.encode())
        self[word] = ids = self._packed([t.id for t in self.tokenizer.model.tokenize(spelled)])
        return ids

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as numbers of ``dtype``; special tokens in the text count, none are added."""
        if not self.by_word or _UNUSUAL.search(text) or any(s in text for s in self.special):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, _WORDS.findall(text.lower())))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a definition, kept while a worker process lives."""
    return WordEncoder(definition)
