"""Token ids of texts from a byte-level BPE tokenizer file.

Such tokenizers never join a token across the start of a run of white
space, so a text's ids are those of its words (each with the white space
before it) in a row.  Words repeat a lot: each task asks the tokenizer only
for words it has not met yet, which is several times faster than encoding
whole texts and gives the same ids.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence

from tokenizers import Tokenizer

#: Unicode white space, and Latin letters.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: A word ends before white space, and also where a comma, full stop or
#: exclamation mark follows a letter.
_WORD = re.compile(f"[{_SPACE}]*[{_LETTER}]++(?=[.,!])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: How byte-level vocabularies spell a byte: printable Latin-1 characters stand
#: for themselves, the others follow from code point 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLED = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Known(dict):
    """Ids of the words met so far, as bytes; asks the tokenizer for new ones."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word[0] == "\n" and word[1:].isalpha():
            self[word] = found = self["\n"] + self[word[1:]]
            return found
        if word.removeprefix(" ").isalpha():  # the tokenizer would not split it first
            spelled = word.encode().decode("latin-1").translate(_SPELLED)
            ids = [token.id for token in self._model.tokenize(spelled)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``max_words`` bounds the memory for known words; beyond it they are
    forgotten and looked up again.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known, self._max_words = _Known(self._tokenizer), max_words

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text as bytes, in order; a null text has none."""
        for text in texts:
            if len(self._known) > self._max_words:
                self._known.clear()
            if text and any(token in text for token in self._added):  # a token of its own, whatever its words are
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
                yield struct.pack(f"<{len(ids)}I", *ids)
            else:
                yield b"".join(map(self._known.__getitem__, _WORD.findall(text or "")))
