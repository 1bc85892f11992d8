"""Tokenisation of Arrow text columns into arrays of word hashes, in batches of a few megabytes."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.arrays import hash_pairs, offsets, chunk_slices, stretches

# Bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 3 * 2**20
# Words up to this length use vectorised, chunk-wise hashing; longer ones are hashed individually.
SHORT_WORD_BYTES, CHUNK_BYTES = 64, 8
CHUNK_MASKS = np.array([256**size - 1 for size in range(CHUNK_BYTES + 1)], np.uint64)
# Unicode character name prefixes of scripts written without spaces between words.
UNSPACED_SCRIPTS = tuple(
    "CJK IDEOGRAPHIC HIRAGANA KATAKANA HALFWIDTH THAI LAO KHMER MYANMAR".split()
)


@dataclass(frozen=True)
class Words:
    """The word hashes of a batch of texts, stored as a flat array with offsets.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. Hashes are 64-bit and depend
    only on the word's bytes, so they are consistent across tasks.
    """

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hashes in ascending order and each word's index into them."""
        codes, distinct = pd.factorize(self.hashes)
        order = np.argsort(distinct)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return distinct[order], ranks[codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation."""
    return _split_by_mask(texts, _word_byte_mask)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into case-folded runs of Unicode letters and digits."""
    return _split_by_mask(_casefold(texts), _term_byte_mask)


def split_term_parts(texts: pa.Array) -> Words:
    """Split texts into terms, treating each character of an unspaced script as its own term."""
    joined, text_starts = _concat_texts(_casefold(texts))
    content = np.frombuffer(joined, np.uint8)
    in_term = _term_byte_mask(content)
    is_unspaced = _non_ascii_mask(
        content, lambda char: unicodedata.name(char, "").startswith(UNSPACED_SCRIPTS)
    )
    prev_in_term = np.roll(in_term, 1)
    is_start = (
        in_term
        & (content & 0xC0 != 0x80)
        & (~prev_in_term | is_unspaced | np.roll(is_unspaced, 1))
    )
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(prev_in_term & (is_start | ~in_term))
    return Words(
        _hash_spans(joined, starts, stops - starts),
        np.searchsorted(starts, text_starts),
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` covering about ``SLICE_BYTES`` each."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def _casefold(texts: pa.Array) -> pa.Array:
    # "ß" uppercases to "SS", so normalise both to "ss".
    return pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one space-separated, space-padded buffer, and their start offsets."""
    encoded = as_bytes(texts)
    starts = offsets(np.fromiter(map(len, encoded), np.int64) + 1)
    return b" ".join([*encoded, b" " * CHUNK_BYTES]), starts


def _split_by_mask(
    texts: pa.Array, mask_fn: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts into the runs of bytes selected by ``mask_fn``, which must exclude spaces."""
    joined, text_starts = _concat_texts(texts)
    starts, stops = stretches(mask_fn(np.frombuffer(joined, np.uint8))).T.copy()
    return Words(
        _hash_spans(joined, starts, stops - starts),
        np.searchsorted(starts, text_starts),
    )


def _word_byte_mask(content: np.ndarray) -> np.ndarray:
    return (content != ord(" ")) & ~_between(content, "\t", "\r")


def _term_byte_mask(content: np.ndarray) -> np.ndarray:
    """Return a byte mask of the letters, marks and digits in lowercased UTF-8."""
    ascii_mask = _between(content, "a", "z") | _between(content, "0", "9")
    return ascii_mask | _non_ascii_mask(
        content, lambda char: unicodedata.category(char)[0] in "LMN"
    )


def _non_ascii_mask(
    content: np.ndarray, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Return a byte mask of the multi-byte characters that satisfy ``predicate``."""
    mask = np.zeros(len(content), bool)
    positions = np.flatnonzero(content >= 0x80)
    non_ascii = content[positions]
    codes, code_points = pd.factorize(
        np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    )
    matches = np.array([predicate(chr(code_point)) for code_point in code_points], bool)
    # In a multi-byte UTF-8 character, only the leading byte has both of its top bits set.
    mask[positions] = matches[codes][np.cumsum(non_ascii >= 0xC0) - 1]
    return mask


def _between(content: np.ndarray, first: str, last: str) -> np.ndarray:
    return (content >= ord(first)) & (content <= ord(last))


def _hash_spans(content: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span of ``content``, which must have a chunk of padding after the last span."""
    chunk_view = np.ndarray(len(content) - CHUNK_BYTES + 1, "<u8", content, strides=1)

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return chunk_view[positions] & CHUNK_MASKS.take(remaining, mode="clip")

    hashes = hash_pairs(sizes.astype(np.uint64), read_chunks(starts, sizes))
    pending = np.flatnonzero(sizes > CHUNK_BYTES)
    for offset in range(CHUNK_BYTES, SHORT_WORD_BYTES, CHUNK_BYTES):
        remaining = sizes[pending] - offset
        hashes[pending] = hash_pairs(
            hashes[pending], read_chunks(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > CHUNK_BYTES]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(content[starts[i] : starts[i] + sizes[i]])
    return hashes
