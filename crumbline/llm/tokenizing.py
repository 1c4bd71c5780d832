"""Encode texts with a tokenizer file, word by word where that gives the same ids."""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# White space that a byte-level tokenizer may join: three signs, or two at the text's end. It
# never joins a space or newline elsewhere with what stands before it.
_JOINED_SPACE = re.compile(r"\s\s(?:\s|\Z)")
# Marks that end a word. A run of them is a part of its own.
_MARKS = ".,:;!?%*#$&|"
_NOT_LATIN = re.compile("[^\0-ɏ]")
_CACHED_WORDS = 200_000


class _Known(dict):
    """What ``find`` gives for each key, kept for the first _CACHED_WORDS keys."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(self) < _CACHED_WORDS:
            self[key] = found
        return found


class TextEncoder:
    """Token ids of texts as packed integers, equal to those of ``Tokenizer.encode`` without special
    tokens added.

    A byte-level BPE tokenizer splits a text before it merges bytes, and a space before a word
    starts a new part. So a text may be cut at its spaces and newlines, and the ids of a word that has been
    seen before are looked up. Texts with runs of white space or special tokens, and all texts of other
    kinds of tokenizers, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not spec.get("post_processor")
        )
        # The sign that stands for each byte in the vocabulary, for the bytes that UTF-8 has.
        bare = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        signs = {}
        for char in [*map(chr, range(0x800)), *map(chr, range(0x800, 0xD800, 0x40)), *map(chr, range(0xE000, 0x110000, 0x1000))]:
            signs |= zip(char.encode(), "".join(part for part, _ in bare.pre_tokenize_str(char)))
        self.signs = "".join(signs.get(byte, "\ufffe") for byte in range(256))
        special = [re.escape(token["content"]) for token in spec.get("added_tokens") or []]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.code = self.dtype.char
        self.words = _Known(self._word)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, piece: str) -> bytes:
        """Ids of a piece between two cuts."""
        stem = piece.rstrip(_MARKS)
        if not stem.removeprefix(" ").isalpha() or _NOT_LATIN.search(stem):
            return self._whole(piece)
        if len(stem) < len(piece):
            return self.words[stem] + self.words[piece[len(stem) :]]
        # Letters alone are one part, which the model takes as it is.
        signs, _ = charmap_decode(piece.encode(), "strict", self.signs)
        return array(self.code, [t.id for t in self.model.tokenize(signs)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, packed as ``dtype``."""
        if not self.by_word or "\0" in text or _JOINED_SPACE.search(text) or self.special.search(text):
            return self._whole(text)
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.words.__getitem__, pieces))
