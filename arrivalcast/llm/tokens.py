"""Batch tokenization that produces the same token IDs as encoding each full text individually."""

import os
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from arrivalcast.llm.text import to_binary_array, get_bytes_and_offsets

_MAX_CACHE_ENTRIES = 500_000
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    The file is read once on the driver, so executors do not need a copy.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        encoding="utf-8"
    )


class TextEncoder(dict):
    """Caching encoder that maps text to token IDs packed as little-endian 32-bit integers.

    Byte-level BPE never merges across word boundaries, so texts are split at those boundaries and each distinct
    segment is encoded once. Other tokenizer types receive the full text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._alphabet = _byte_alphabet()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = _splits_at_words(self._tokenizer) and all(
            map(_stays_in_one_part, added_tokens)
        )
        added_token_chars = set("".join(token.content for token in added_tokens))
        self._ends_word = _byte_mask(
            set(string.punctuation + string.whitespace) - added_token_chars
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text."""
        if len(self) > _MAX_CACHE_ENTRIES or not self._by_word:
            self.clear()
        data, text_offsets = get_bytes_and_offsets(texts)
        split_offsets = (
            self._word_edges(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        packed_ids = [
            self[segment]
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, segment_offsets = get_bytes_and_offsets(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices)
        )
        return (
            id_bytes.view("<u4"),
            segment_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def __missing__(self, segment: bytes) -> bytes:
        text = segment.decode()
        if self._by_word and _LATIN_WORD_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in self._merge(
                    segment.decode("latin-1").translate(self._alphabet)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(segment) <= 32:
            self[segment] = packed
        return packed

    def _word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the pre-tokenizer is guaranteed to split, regardless of context."""
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # There are no whitespace characters between U+00C0 and U+07FF.
        is_visible = is_letter | (data >= 0xC3) & (data <= 0xDF)
        is_printable = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        letter_run_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_boundary[letter_run_ends] = self._ends_word[data[letter_run_ends]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[2:-1] |= (
            is_printable[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def _splits_at_words(tokenizer: tokenizers.Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
    return (
        is_byte_level
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def _stays_in_one_part(token: tokenizers.AddedToken) -> bool:
    return bool(re.fullmatch(r"[<\[][!-~]*", token.content)) and not (
        token.lstrip or token.rstrip or token.single_word
    )


def _byte_mask(characters: set[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


def _byte_alphabet() -> str:
    """Build the byte-level BPE alphabet: printable bytes map to themselves, the rest to code points from U+0100."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return "".join(
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    )
