"""Test document generators and helpers. All words, including abusive ones, are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import records

DOCUMENTS = "doc_id long, text string"
Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "count",
    "group",
    "owner",
    "stays",
    "id_hash",
    "text_hash",
    "address",
    "fingerprint",
    "lot",
    "pool",
    "block",
    "rank",
    "grade",
    "assessment",
    "features",
    "probability",
    "host",
    "key",
    "part",
    "mask",
    "digest",
    "words",
    "good",
    "A",
    "planes",
    "cluster",
    "score",
    "_salt",
    "odd.name",
)


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions or substitutions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for index in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[index : index + 1] = rng.choice(
            [[], [f"new{index}"], [f"new{index}", words[index]]]
        )
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return nulls, blanks, unusual characters, a very long text and word, and duplicate rows and IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, generate_text(50, seed=-1)),
        (-4, "one"),
        (-5, "  Two\twords\n"),
        (
            -6,
            "É é ß İ no\u00a0break \u2003 wide\x1c\x85 nul\x00 😀 漢字 <|endoftext|> it's  'd",
        ),
        (-7, generate_text(60, seed=-7_000)),
        (-7, generate_text(60, seed=-7_000)),
        (-7, generate_text(60, seed=-8_000)),
        (-(2**63), "x" * 50_000),
        (2**63 - 1, generate_text(80_000, seed=-9_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def row_multiset(df: DataFrame, columns: Iterable[str] | None = None) -> Counter:
    """Count occurrences of each row tuple over ``columns`` (all columns by default)."""
    names = list(columns or df.columns)
    return Counter(tuple(record[name] for name in names) for record in records(df))
