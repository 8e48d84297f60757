"""Token ids of texts, from a tokenizer file whose tokens never span white space."""

from __future__ import annotations

import os
import re
import struct

import numpy as np


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read once where the job starts.

    Tasks get the definition itself (a few MB, the size of its vocabulary), so
    the file need not exist on the executors. ``path`` defaults to the word
    tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def largest_id(definition: str) -> int:
    """The highest token id that a tokenizer can give."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values(), default=0)


# Words of these letters and marks alone are lower-cased and cut into runs of
# either kind; no other rule of the tokenizer touches them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:;=-@\[-`{-~"
_PLAIN = re.compile(f"[{_LETTERS}{_MARKS}]+")
_RUN = re.compile(f"[{_LETTERS}]+|[{_MARKS}]+")


class WordTokens(dict):
    """Little-endian 32-bit token ids of words, encoded once for words that recur.

    The tokenizer drops white space and joins nothing across it, so the ids of
    a text are those of its words in order. Plain words go straight to its
    merge rules, all others through the whole tokenizer.
    """

    def __init__(self, definition: str, limit: int = 800_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.limit = limit
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.symbols = {i: split(chr(i))[0][0] for i in range(33, 256)
                        if _PLAIN.fullmatch(chr(i))}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if _PLAIN.fullmatch(text):
            runs = _RUN.findall(text.lower())
            if len(runs) > 1:
                value = b"".join([self[run.encode()] for run in runs])
            else:
                value = self._packed([t.id for t in self.model.tokenize(
                    runs[0].translate(self.symbols))])
        else:
            value = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(word) <= 64:  # longer ones hardly recur
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str | None, end_id: int) -> np.ndarray:
        """The ids of ``text`` (null: none) and then ``end_id``."""
        words = (text or "").encode("utf-8", "replace").split()
        data = b"".join(map(self.__getitem__, words)) + int(end_id).to_bytes(4, "little")
        return np.frombuffer(data, "<u4")
