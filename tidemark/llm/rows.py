"""Row keys and filtering helpers for documents whose ids may be null or duplicated."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin, broadcast_limit

ROW_KEY = ("id_hash", "text_hash")
# Blocked Bloom filter: each key sets a few bits in a single 64-bit word. Once the filter reaches
# its maximum size, additional keys only increase the false positive rate.
KEYS_PER_WORD = 8
BITS_PER_KEY = 4
MAX_FILTER_WORDS = 2**22


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which match for rows with the same id and text."""
    return [
        F.xxhash64(doc_id()).alias("id_hash"),
        F.xxhash64(text()).alias("text_hash"),
    ]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def with_address(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``address``, a more compact join key than ``ROW_KEY``.

    The address is the id itself, or a hash of the id and text if the id is duplicated.
    """
    texts = documents.select(
        doc_id(), text(), F.coalesce(doc_id(), F.lit(0)).alias("address")
    )
    duplicate_ids = texts.groupBy("address").count().filter("count > 1")
    hashed_address = F.when(F.col("count").isNotNull(), F.xxhash64("address", "text"))
    return (
        LookupJoin(checkpoint(duplicate_ids), ["address"])
        .join(texts, spread_by="text", how="left")
        .select(
            "doc_id", "text", F.coalesce(hashed_address, "address").alias("address")
        )
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return documents whose ``ROW_KEY`` is not in ``excluded_keys``, preserving all columns."""
    keep_flags = excluded_keys.select(*ROW_KEY, F.lit(False).alias("stays")).distinct()
    return (
        _join_verdicts(documents, checkpoint(keep_flags))
        .filter("stays IS NULL")
        .select("row.*")
    )


def deduplicate_by_group(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Keep exactly one document per group, preserving all columns.

    ``members`` has one row per document with its ``ROW_KEY``, its ``group`` and an ``owner`` flag
    marking the row to keep. If duplicate ids give a group several owners, the lowest key is kept.
    """
    members = checkpoint(members)
    key = F.struct(*ROW_KEY)
    owners = members.filter("owner")
    stats = owners.groupBy("group").agg(
        F.min(key).alias("winner"), F.count("*").alias("owners")
    )
    ties = LookupJoin(checkpoint(stats.filter("owners > 1")), ["group"])
    if not ties.count:
        return exclude_documents(documents, members.filter("NOT owner"))

    drop_flags = members.filter("NOT owner").select(
        *ROW_KEY, F.lit(False).alias("stays")
    )
    tie_flags = ties.join(owners, spread_by="text_hash").select(
        *ROW_KEY, key == F.col("winner")
    )
    flagged = _join_verdicts(
        documents, checkpoint(drop_flags.union(tie_flags).distinct())
    )
    resolved_ties = flagged.filter("stays").dropDuplicates(list(ROW_KEY))
    return flagged.filter("stays IS NULL").unionByName(resolved_ties).select("row.*")


def _join_verdicts(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Left join documents to ``keep_flags``, nesting them in ``row`` to avoid name collisions.

    If ``keep_flags`` is too large to broadcast, documents are prefiltered with a Bloom filter of
    its keys. Only possible matches are shuffled; the rest cannot have a flag and skip the join.
    """
    nested = documents.select(F.struct("*").alias("row"), *row_key())
    lookup = LookupJoin(keep_flags, ROW_KEY)
    if lookup.size <= broadcast_limit(documents.sparkSession):
        return nested.join(F.broadcast(keep_flags), list(ROW_KEY), "left")

    n_words = min(lookup.count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(*ROW_KEY), F.lit(n_words))
    shifts = (
        F.shiftright(F.hash(*ROW_KEY), 6 * n).bitwiseAND(63)
        for n in range(BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = keep_flags.groupBy(word_index.alias("word")).agg(
        F.bit_or(key_mask).alias("set")
    )
    probed = nested.join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
    might_match = F.col("set").bitwiseAND(key_mask).eqNullSafe(key_mask)
    candidates = probed.filter(might_match).join(keep_flags, list(ROW_KEY), "left")
    return candidates.unionByName(probed.filter(~might_match), allowMissingColumns=True)
