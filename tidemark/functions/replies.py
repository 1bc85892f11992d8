"""ABI decoding of contract replies, which are hex-encoded sequences of 32-byte big-endian words."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.periods import quotient

WORD_BYTES = 32
# A 78-digit number is stored in three blocks, each with enough headroom to shift in four bytes.
BLOCKS, BLOCK_DIGITS, STEP_BYTES = 3, 26, 4
# An offset or length wider than four bytes is out of bounds for any reply that fits in a row.
SIZE_BYTES = 4


def reply_bytes(result_hex: Column) -> Column:
    """Decode a hex reply to bytes; null unless it is ``0x`` plus one or more complete words."""
    is_word_aligned = F.octet_length(result_hex) % (2 * WORD_BYTES) == len("0x")
    has_prefixed_data = result_hex.startswith("0x") & (result_hex != "0x")
    return F.when(
        is_word_aligned & has_prefixed_data, F.unhex(F.substr(result_hex, F.lit(3)))
    )


def decode_uint256(reply: Column) -> Column:
    """Decode the first word to a base-10 string, since it can have up to 78 digits."""
    chunk_bytes = 7
    high, low = (
        _number_at(reply, WORD_BYTES - offset_from_end, chunk_bytes)
        for offset_from_end in (2 * chunk_bytes, chunk_bytes)
    )
    small_value = high * F.lit(Decimal(256**chunk_bytes)) + low
    is_small = _is_zero(reply, 0, WORD_BYTES - 2 * chunk_bytes)
    return F.when(is_small, small_value.cast("string")).otherwise(
        _decode_uint256(reply)
    )


def decode_uint8(reply: Column) -> Column:
    """Decode the first word as a uint8; null if it is out of range."""
    return _small_word_at(reply, 0, size=1).cast("smallint")


def decode_string(reply: Column) -> Column:
    """Decode the string that the first word points to; null if out of bounds or invalid UTF-8."""
    offset = _small_word_at(reply, 0, SIZE_BYTES)
    length = _small_word_at(reply, offset, SIZE_BYTES)
    text = _slice(reply, offset + WORD_BYTES, length).cast("string")
    is_in_bounds = offset + WORD_BYTES + length <= F.octet_length(reply)
    return F.when(is_in_bounds, F.try_validate_utf8(text))


def _slice(reply: Column, offset: Column | int, size: Column | int) -> Column:
    return F.substr(
        reply, F.lit(offset + 1).try_cast("int"), F.lit(size).try_cast("int")
    )


def _is_zero(reply: Column, offset: Column | int, size: int) -> Column:
    return _slice(reply, offset, size) == bytes(size)


def _number_at(reply: Column, offset: Column | int, size: int) -> Column:
    return F.conv(F.hex(_slice(reply, offset, size)), 16, 10).try_cast("bigint")


def _small_word_at(reply: Column, offset: Column | int, size: int) -> Column:
    """Decode the word at ``offset``; null if its value does not fit in ``size`` bytes."""
    padding = WORD_BYTES - size
    return F.when(
        _is_zero(reply, offset, padding), _number_at(reply, offset + padding, size)
    )


def _decode_uint256(reply: Column) -> Column:
    """Convert the first word to base 10 in blocks, carrying up from the least significant one."""
    base = F.lit(Decimal(10**BLOCK_DIGITS))
    block_type = f"decimal({BLOCK_DIGITS},0)"

    def shift_and_add(blocks: Column, offset: Column) -> Column:
        carry = _number_at(reply, offset, STEP_BYTES)
        shifted = []
        for i in range(BLOCKS):
            total = blocks[i] * F.lit(Decimal(256**STEP_BYTES)) + carry
            shifted.append((total % base).cast(block_type))
            carry = quotient(total, base)
        return F.array(*shifted)

    def format_blocks(blocks: Column) -> Column:
        padded = F.transform(
            blocks, lambda block: F.lpad(block.cast("string"), BLOCK_DIGITS, "0")
        )
        return F.ltrim(F.array_join(F.reverse(padded), ""), F.lit("0"))

    offsets = F.lit(list(range(0, WORD_BYTES, STEP_BYTES)))
    initial_blocks = F.lit([0] * BLOCKS).cast(f"array<{block_type}>")
    return F.aggregate(offsets, initial_blocks, shift_and_add, format_blocks)
