"""Token ids of whole texts, with a cache of words.

The tokenizer drops white space and never joins across it, so the ids of a
text are those of its words in a row. Most words of a collection are
repeats; each Python worker tokenizes a word once and reuses the ids.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
_PUNCTUATION = b".,!?;:$&%*#|)"
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write visible bytes as themselves and the others, in order, from U+0100 on.
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Words(dict):
    """Ids of words by their bytes, with ASCII letters in lower case; an unknown word is tokenized on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text, bare = word.decode("utf-8"), word.rstrip(_PUNCTUATION)
        if text.isalpha() and (text.isascii() or text == text.lower() and unicodedata.is_normalized("NFC", text)):
            # Letters in normal form are one unit to the tokenizer, so its model can be asked directly.
            found = [t.id for t in self._model.tokenize(word.decode("latin-1").translate(_BYTE_CHARACTERS))]
        elif bare and len(bare) < len(word) and bare.decode("utf-8").lower()[-1].isalpha():
            # The lower case of a letter can end in a mark, which the tokenizer joins with the punctuation behind it.
            self[word] = ids = self[bare] + self[word[len(bare):]]
            return ids
        else:
            found = self._tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = ids = np.array(found, "<u4").tobytes()
        return ids


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self._words = _Words(tokenizer)

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, as the tokenizer gives them for the whole text."""
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        return b"".join(map(self._words.__getitem__, text.encode("utf-8").lower().split()))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, kept between tasks."""
    return WordTokenizer(path)
