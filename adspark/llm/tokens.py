"""Token ids of whole texts, the same as the tokenizer's own, at many times its speed.

The tokenizer lower-cases, drops white space and encodes each run of letters,
each digit and each run of symbols by itself.  The ids of a word between white
space therefore never depend on its neighbours, so a task encodes a word once
and remembers its ids.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words remembered by a worker at a time; beyond, it starts afresh.
REMEMBERED = 500_000

# Up to here the alphabets have letters and digits whose classes and lower case are settled.
_PLAIN_END = 0x250
_letters = "".join(chr(c) for c in range(_PLAIN_END) if unicodedata.category(chr(c))[0] == "L")
_digits = "".join(chr(c) for c in range(_PLAIN_END) if unicodedata.category(chr(c))[0] == "N")
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_letters}]+|[{_digits}]|[^\x85\xa0{_letters}{_digits}]+")
# Words with other letters, or with what may be a special token, go to the tokenizer as they are.
_UNUSUAL = re.compile("[^\x00-ɏ]|İ|<\\|")


def _byte_alphabet() -> dict[int, int]:
    """The vocabulary's letter for each byte: printable ones stand for themselves, others follow from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


class _Pieces(dict):
    """Ids of pieces, each a run of letters or symbols or one digit in lower case, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize, self.alphabet = tokenizer.model.tokenize, _byte_alphabet()
        self.packed = [k.to_bytes(4, "little") for k in range(tokenizer.get_vocab_size())]

    def __missing__(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        letters = piece if plain else piece.encode().decode("latin-1").translate(self.alphabet)
        packed = self.packed
        ids = self[piece] = b"".join([packed[t.id] for t in self.tokenize(letters)])
        return ids


class _Words(dict):
    """Ids of words by their UTF-8 bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.pieces = tokenizer, _Pieces(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if _UNUSUAL.search(text):
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            ids = b"".join(map(self.pieces.__getitem__, _PIECES.findall(text.lower())))
        self[word] = ids
        return ids


class FastEncoder:
    """`encode(text)` gives the ids of a UTF-8 text as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self.known = _Words(Tokenizer.from_file(path))

    def encode(self, text: bytes) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.known.pieces.clear()
        return b"".join(map(self.known.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> FastEncoder:
    """The worker's encoder, kept from task to task with what it remembers."""
    return FastEncoder(path)
