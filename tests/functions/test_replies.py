from random import Random

from pyspark.sql import functions as F

from tests.rows import encoded
from tidemark.functions import replies


def decode(frames, decoder, responses):
    return frames.evaluate(
        decoder(replies.reply_bytes(F.col("text"))), "text string", zip(responses)
    )


def words(*numbers):
    return "0x" + "".join(f"{number:064x}" for number in numbers)


def test_uint256_decodes_exactly_at_every_bit_length(frames):
    rng = Random(0)
    numbers = [2**bits - 1 for bits in range(257)] + [
        10**digits for digits in range(78)
    ]
    numbers += [rng.getrandbits(bits) for bits in range(1, 257)]
    actual = decode(frames, replies.decode_uint256, map(encoded, numbers))
    assert actual == list(map(str, numbers))


def test_decode_uint256_ignores_hex_case_and_trailing_words(frames):
    responses = ["0x" + "AB".rjust(64, "0"), words(171, 2**255)]
    assert decode(frames, replies.decode_uint256, responses) == ["171", "171"]


def test_malformed_hex_responses_decode_to_null(frames):
    # Synthetic, deliberately corrupted responses.
    valid = encoded(1)
    responses = [
        None,
        "",
        "0x",
        valid[2:],
        valid[:-1],
        valid + "00",
        valid.upper(),
        valid[:-1] + "g",
    ]
    responses += [
        valid[:-1] + "\n",
        valid[:-1] + " ",
        valid[:-2] + "é",
        "0x-" + valid[3:],
    ]
    assert set(decode(frames, lambda response: response, responses)) == {None}


def test_decode_uint8_returns_null_on_overflow(frames):
    responses = map(encoded, [0, 255, 256, 2**200])
    assert decode(frames, replies.decode_uint8, responses) == [0, 255, None, None]


def test_decode_string_round_trips(frames):
    symbols = ["GLD", "", " padded ", "é🎁" * 20, "x" * 32, "a\0b"]
    assert decode(frames, replies.decode_string, map(encoded, symbols)) == symbols


def test_decode_string_accepts_unaligned_and_zero_offsets(frames):
    unaligned = words(33) + "ff" + f"{2:064x}" + b"ok".hex().ljust(62, "0")
    assert decode(frames, replies.decode_string, [unaligned, words(0)]) == ["ok", ""]


def test_decode_string_returns_null_for_out_of_bounds_data_or_invalid_utf8(frames):
    out_of_bounds = [
        words(32),
        words(32, 1),
        words(32, 33, 0),
        words(64, 0),
        words(33, 0),
    ]
    oversized = [
        words(2**31, 0),
        words(2**32 - 1, 0),
        words(32, 2**32 - 1),
        words(2**255, 0),
    ]
    invalid_utf8 = [encoded(b"\xff"), encoded(b"\xc3"), encoded(b"\xed\xa0\x80")]
    assert set(
        decode(frames, replies.decode_string, out_of_bounds + oversized + invalid_utf8)
    ) == {None}
