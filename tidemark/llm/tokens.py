"""Tokenization with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from tidemark.llm.arrays import offsets, concat_ranges
from tidemark.llm.rows import doc_id, text
from tidemark.llm.words import as_bytes, slice_batches

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2 family vocabularies, applied before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
# The lookahead overflows the tokenizer's stack on very long whitespace runs. Runs over this length
# get a delimiter where the pattern would end them, so they are merged whole without the lookahead.
MAX_RUN_LENGTH = 4096
LONG_WHITESPACE_PATTERN = rf"(?<!\s)\s{{{MAX_RUN_LENGTH},}}(?!\S)"
# Delimiters that separate words encoded in a single call. They cannot occur inside a word, because
# a word never has a visible ASCII character before a space.
WORD_END, RUN_BREAK = "< >", "[ ]"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file. The first id after its ranks is the end-of-document id."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a local rank file, by default ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    def encoding(self, special_tokens: Sequence[str] = ()) -> tiktoken.Encoding:
        """Build the tokenizer, assigning special tokens the ids after the highest rank."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_ids = {
            token: n for n, token in enumerate(special_tokens, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )


class Encoder:
    """Batch encoder that runs BPE once per distinct word. Input text cannot inject ``end_id``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = vocabulary.encoding([WORD_END, RUN_BREAK])
        self.end_id = self._encoding.encode_single_token(WORD_END)
        self.id_type = unsigned_type(self.end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        words, word_bounds = _split_before_spaces(texts)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(
            pc.binary_length(words.dictionary).to_numpy() > MAX_RUN_LENGTH
        ):
            unique_words[i] = regex.sub(
                LONG_WHITESPACE_PATTERN, rf"\g<0>{RUN_BREAK}", unique_words[i]
            )
        joined_words = WORD_END.join([*unique_words, ""])
        encoded = self._encoding.encode_to_numpy(joined_words, allowed_special="all")
        encoded = encoded[encoded <= self.end_id].astype(self.id_type)

        stops = np.flatnonzero(encoded == self.end_id)
        codes = words.indices.to_numpy()
        token_counts = (np.diff(stops, prepend=-1) - 1)[codes]
        token_ids = encoded[concat_ranges(stops[codes] - token_counts, token_counts)]
        bounds = offsets(token_counts)[word_bounds]
        return np.insert(token_ids, bounds[1:], self.end_id), bounds + np.arange(
            len(bounds)
        )


def unsigned_type(max_value: int) -> np.dtype:
    """Return little-endian uint16 if it can hold ``max_value``, otherwise uint32."""
    return np.dtype("<u2" if max_value < 2**16 else "<u4")


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row. The end token counts, so null text has one."""

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or Encoder(vocabulary)
            _, bounds = encoder.encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(bounds)}
            )

    return documents.select(doc_id(), text()).mapInArrow(
        count_batch_tokens, "doc_id long, n_tokens long"
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words with leading whitespace, returning the words and per-text offsets.

    The split pattern never matches from a visible character into whitespace, so words encode the
    same as they would in context. Only visible ASCII and two-byte characters from U+00C0 onward
    are treated as visible.
    """
    contents = as_bytes(texts)
    bounds = offsets(np.fromiter(map(len, contents), np.int64))
    data = np.frombuffer(b"".join(contents), np.uint8)
    ends_visible_char = (data > ord(" ")) & (data < 0x7F)
    ends_visible_char[1:] |= data[:-1] >= 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, bounds)
