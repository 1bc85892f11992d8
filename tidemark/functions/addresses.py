"""Validation and normalisation of account addresses and node URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with \A and \z, because $ would accept a trailing newline.
ADDRESS_PATTERN = r"\A(0[xX])?[0-9a-fA-F]{40}\z"
URL_PATTERN = r"\A[A-Za-z]+://\S+\z"


def is_address(text: Column) -> Column:
    """Check whether ``text`` is 40 hex digits with an optional ``0x`` prefix; false for null."""
    return F.coalesce(text.rlike(ADDRESS_PATTERN), F.lit(False))


def is_url(text: Column) -> Column:
    """Check whether ``text`` has the form ``scheme://...`` with no whitespace; false for null."""
    return F.coalesce(text.rlike(URL_PATTERN), F.lit(False))


def canonical_address(text: Column) -> Column:
    """Return the lowercase, ``0x``-prefixed address, or null if ``text`` is not a valid address."""
    return F.when(
        is_address(text), F.concat(F.lit("0x"), F.lower(F.substring(text, -40, 40)))
    )


def normalise_address(text: Column) -> Column:
    """Trim and lowercase a user-supplied address."""
    return F.lower(F.trim(text))
