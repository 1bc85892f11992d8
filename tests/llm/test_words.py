import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tidemark.llm.arrays import hash_pairs
from tidemark.llm.parcels import PayloadFormat
from tidemark.llm.words import (
    SHORT_WORD_BYTES,
    SLICE_BYTES,
    slice_batches,
    split_terms,
    split_words,
)

ALPHABET = " \t\n\x0b\r\x00\x08\x0e\x1c\u00a0aAbzÉéß漢,“109/:`{𝐀😀"
TEXTS = st.lists(st.none() | st.text(ALPHABET, max_size=20), max_size=6)


def hashes_per_text(words):
    return [
        words.hashes[start:stop].tolist()
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]


def hash_of(word):
    """Compute the reference hash of a single word, without batching."""
    if len(word) > SHORT_WORD_BYTES:
        return xxh64_intdigest(word)
    state = np.uint64([len(word)])
    for start in range(0, len(word), 8):
        state = hash_pairs(
            state, np.uint64(int.from_bytes(word[start : start + 8], "little"))
        )
    return state.item()


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    result = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert hashes_per_text(result) == [list(map(hash_of, words)) for words in expected]


@given(TEXTS)
def test_terms_ignore_case_and_punctuation(texts):
    result = split_terms(pa.array(["sliced off", *texts])[1:])
    expected = [regex.findall(r"[\pL\pN]+", (text or "").casefold()) for text in texts]
    assert hashes_per_text(result) == [
        [hash_of(term.encode()) for term in terms] for terms in expected
    ]


def test_hash_depends_on_every_byte_for_any_word_length():
    words = {
        "a" * position + char + "a" * (length - position - 1)
        for length in range(1, 2 * SHORT_WORD_BYTES)
        for position in range(length)
        for char in "ab\x00"
    }
    hashes = split_words(pa.array([" ".join(words)])).hashes.tolist()
    assert hashes == [hash_of(word.encode()) for word in words]
    assert len(set(hashes)) == len(words)


@given(TEXTS)
def test_ranks_index_into_sorted_vocabulary(texts):
    words = split_words(pa.array(texts, pa.string()))
    vocabulary, ranks = words.ranked()
    assert vocabulary.tolist() == sorted(set(words.hashes.tolist()))
    assert np.array_equal(vocabulary[ranks], words.hashes)


def test_slice_batches_preserves_rows_and_limits_size():
    batch = pa.record_batch({"text": ["x" * (SLICE_BYTES // 3), None, ""] * 10})
    slices = list(slice_batches([batch, batch[:0]]))
    assert pa.concat_batches(slices).equals(batch)
    assert max(map(len, slices)) <= 10


def test_payload_round_trip():
    payload_format = PayloadFormat(("<u8", "<i4", "<f8"))
    columns = [
        np.uint64([2**64 - 1, 0, 7]),
        np.int32([-1, 300, 2**31 - 1]),
        np.array([0.1, -2, 3]),
    ]
    for size in (3, 1, 0):
        inputs = [column[:size] for column in columns]
        assert all(
            map(
                np.array_equal,
                payload_format.unpack(payload_format.pack(*inputs)),
                inputs,
            )
        )
