"""Token ids of whole texts, with each distinct word encoded once per worker.

Encoding is exact: a text is cut only where the tokenizer itself always cuts. Two
kinds of tokenizer files qualify, both byte-level: those that keep white space in
front of the next word, and those that drop white space. Texts made of Latin letters,
digits and plain signs are split into words here, which go to the file's model alone;
that takes half the time. Other texts are cut at white space, and the pieces go
through the whole tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

_SPACE = "\t-\r \x85\xa0  -     　"
_KEEP_SPACE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_DROP_SPACE = re.compile(f"[^{_SPACE}]+")

# Texts whose words are plain to see: no apostrophe, no character that may combine.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"[\n -&(-~{_LATIN}]*").fullmatch

# Entries kept per worker; beyond them the store starts afresh.
STORED_PIECES = 600_000
# Characters of text taken up in one go.
_BATCH_CHARS = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # special tokens' strings in a text are ordinary text
        self.vocab_size = self.tokenizer.get_vocab_size()
        drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self._pieces = (_DROP_SPACE if drops_space else _KEEP_SPACE).findall
        self._stored: dict[str, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        digits = "[0-9]" if len(self.tokenizer.pre_tokenizer.pre_tokenize_str("12")) == 2 else "[0-9]+"
        word = f"[{_LATIN}]+|{digits}|[^\\s0-9{_LATIN}]+"
        self._words = re.compile(word if drops_space else f" ?(?:{word})|\\s+(?!\\S)|\\s+").findall
        self._model = Tokenizer(self.tokenizer.model)
        self._stored_words: dict[str, bytes] = {}
        # the byte-level alphabet: a printable byte is its own character, the rest follow from 256 on
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in own]
        self._alphabet = {b: 256 + i for i, b in enumerate(others)}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        batch, size = [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= _BATCH_CHARS:
                yield from self._encode(batch)
                batch, size = [], 0
        yield from self._encode(batch)

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [(self._stored_words, self._words(t.lower() if self._lowers else t)) if _PLAIN(t) else (self._stored, self._pieces(t)) for t in texts]
        for stored, add in ((self._stored_words, self._spell), (self._stored, list)):
            if len(stored) > STORED_PIECES:
                stored.clear()
            new = list(set().union(*[p for s, p in split if s is stored]).difference(stored))
            encoder = self._model if stored is self._stored_words else self.tokenizer
            found = encoder.encode_batch_fast(add(new), add_special_tokens=False)
            stored.update(zip(new, [array("I", e.ids).tobytes() for e in found]))
        ids = [b"".join(map(stored.__getitem__, pieces)) for stored, pieces in split]
        return ids

    def _spell(self, words: list[str]) -> list[str]:
        """Words in the byte-level alphabet the model reads."""
        return [w if w.isascii() and w.isalnum() else w.encode().decode("latin-1").translate(self._alphabet) for w in words]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)
