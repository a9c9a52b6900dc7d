"""Token ids of whole texts under a public BPE vocabulary whose tokens never span white space."""

from __future__ import annotations

import os
from array import array

WORD_BPE = "word_bpe_49k.json"
END_ID = 1
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 64
# What may follow a word without changing its ids: ASCII characters that are no letters.
_AFTER_WORDS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalpha())
# Byte-level vocabularies write printable Latin-1 characters as themselves and the other bytes, in
# order, as the characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_BPE)


class WordEncoder(dict):
    """Maps a piece of text between two spaces to its ids, as unsigned 32-bit numbers in bytes.

    The vocabulary drops white space and merges only inside runs of letters, of signs, or single
    digits, so the ids of a text are those of its pieces in order. Words repeat, hence each is encoded
    once and remembered, in lower case (which the vocabulary uses) and without the signs after it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}

    def _encoded(self, piece: str) -> bytes:
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word of Latin letters in lower case, which needs no normalising or splitting."""
        ids = self.words.get(word)
        if ids is None:
            named = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_NAMES)
            ids = self.words[word] = array("I", [t.id for t in self.model.tokenize(named)]).tobytes()
        return ids

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > LONGEST_REMEMBERED:
            return self._encoded(piece)
        word = piece.rstrip(_AFTER_WORDS)
        if word.isalpha() and (word.isascii() or max(word) < "\u0180" and "İ" not in word):
            ids = self._word(word.lower())
            if word != piece:
                ids += self[piece[len(word) :]]
        else:
            ids = self._encoded(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null text has none."""
        if not text:
            return b""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.words.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
