from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import MAX_AMOUNT, MIN_POSITIVE_AMOUNT
from tidemark.functions import amounts

# (raw amount, decimals, expected scaled amount)
SCALING_CASES = [
    ("0", 18, "0"),
    ("1", 18, MIN_POSITIVE_AMOUNT),
    ("1500000000000000000", 18, "1.5"),
    ("1500000", 6, "1.5"),
    ("100", 0, "100"),
    ("000120000", 2, "1200"),
    ("123456789000000000000000000", 18, "123456789"),
    ("123456789123456789", 18, "0.123456789123456789"),
    ("999999999999999999", 6, "999999999999.999999"),
    ("9" * 37, 18, MAX_AMOUNT),
]
# Synthetic, deliberately malformed amounts.
INVALID_SCALING_CASES = [(raw, 2) for raw in ("", "0x1f", " 1", "1\n", "-1", "１")] + [
    ("1", 256),
    ("1", -1),
]


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def scale(frames, scale_fn, rows):
    expression = scale_fn(F.col("raw"), F.col("decimals"))
    return frames.evaluate(expression, "raw string, decimals smallint", rows)


def parse(frames, texts):
    return frames.evaluate(
        amounts.parse_amount(F.col("text")), "text string", zip(texts)
    )


def test_scaling_is_exact(frames):
    assert scale(frames, amounts.scale_amount, SCALING_CASES) == [
        Decimal(row[2]) for row in SCALING_CASES
    ]
    assert scale(frames, amounts.scaled_text, SCALING_CASES) == [
        row[2] for row in SCALING_CASES
    ]


def test_scaling_rounds_half_up_and_returns_null_on_overflow(frames):
    rows = [
        ("5", 19),
        ("49", 20),
        ("1", 255),
        ("9" * 37 + "5", 19),
        (str(2**256 - 1), 18),
    ]
    assert scale(frames, amounts.scale_amount, rows) == [
        Decimal(MIN_POSITIVE_AMOUNT),
        0,
        0,
        None,
        None,
    ]


def test_scaled_text_supports_arbitrary_precision(frames):
    digits = str(2**256 - 1)
    actual = scale(frames, amounts.scaled_text, [(digits, 18), ("1", 255)])
    assert actual == [f"{digits[:-18]}.{digits[-18:]}", "0." + "0" * 254 + "1"]


def test_scaling_returns_null_for_invalid_input(frames):
    assert set(scale(frames, amounts.scale_amount, INVALID_SCALING_CASES)) == {None}
    assert set(scale(frames, amounts.scaled_text, INVALID_SCALING_CASES)) == {None}


def test_parses_decimal_and_scientific_notation(frames):
    cases = {
        "12.5": "12.5",
        "  +346. ": "346",
        "-.25": "-0.25",
        "4.636145E+03": "4636.145",
        "6e-06": "0.000006",
        "5e-19": MIN_POSITIVE_AMOUNT,
        "-5e-19": f"-{MIN_POSITIVE_AMOUNT}",
        "4.99999e-19": "0",
        MAX_AMOUNT + "4" * 60: MAX_AMOUNT,
        "0" * 80 + "7": "7",
        "1" + "0" * 80 + "e-80": "1",
        "0e99999999999999999999": "0",
        "1e-999999999": "0",
    }
    assert parse(frames, cases) == [Decimal(value) for value in cases.values()]


def test_parsing_returns_null_for_malformed_or_overflowing_input(frames):
    # Synthetic, deliberately malformed amounts.
    malformed = [
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1.2.3",
        "1,5",
        "NaN",
        "Infinity",
        "１２",
        "1 2",
        "1\n",
    ]
    overflowing = ["1e19", "-1e19", MAX_AMOUNT + "5", "1e999999999", "1e" + "9" * 400]
    assert set(parse(frames, [*malformed, "\t1", *overflowing])) == {None}


def test_formats_amounts_without_scientific_notation(frames):
    rows = [(Decimal(text),) for text in ("0", MIN_POSITIVE_AMOUNT, "1200", "-0.50")]
    plain, fixed = (
        frames.evaluate(format_fn(F.col("amount")), "amount decimal(37,18)", rows)
        for format_fn in (amounts.plain_text, amounts.fixed_text)
    )
    assert plain == ["0", MIN_POSITIVE_AMOUNT, "1200", "-0.5"]
    assert fixed == [f"{amount:.18f}" for (amount,) in rows]
