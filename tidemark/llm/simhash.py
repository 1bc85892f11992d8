"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.components import connected_components
from tidemark.distributed.joins import LookupJoin
from tidemark.llm.hamming_links import hamming_links
from tidemark.llm.pigeonhole import BITS, bit_matrix
from tidemark.llm.rows import ROW_KEY, doc_id, deduplicate_by_group, row_key, text
from tidemark.llm.words import as_bytes, slice_batches

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def near_duplicates(
    documents: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and minimum group id, ``component_id``.

    Two documents match if the Hamming distance of their fingerprints is at most ``distance``, and
    groups are the connected components of the matches. No match is missed. The number of bit
    ``partitions`` only affects cost: fewer partitions mean more probes and fewer candidates. It
    defaults to the value with the lowest estimated cost.

    Null and blank texts have a zero fingerprint and share a group. Null ids are ignored for the
    minimum, so ``component_id`` is null only if every id in the group is null. Each text, however
    long, is held fully in memory by the task that reads it.
    """
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias(
        "fingerprint"
    )
    grouped = _assign_duplicate_groups(documents, shingle, distance, partitions)
    return grouped.select("doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Keep one row with the minimum id per ``near_duplicates`` group, preserving all columns."""
    is_owner = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("owner")
    grouped = _assign_duplicate_groups(documents, shingle, distance, partitions)
    return deduplicate_by_group(documents, grouped.select(*ROW_KEY, "group", is_owner))


def simhash(content: bytes, shingle: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes.

    A shingle is ``shingle`` consecutive ASCII-lowercased words, or all words of a shorter text.
    """
    words = content.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        votes += 2 * bit_matrix(hash_batch).sum(axis=0, dtype=np.int32) - len(
            hash_batch
        )
    return int.from_bytes(np.packbits(votes > 0, bitorder="little"), "little")


def _assign_duplicate_groups(
    documents: DataFrame, shingle: int, distance: int, partitions: int | None
) -> DataFrame:
    if (
        shingle < 1
        or not 0 <= distance < BITS
        or partitions not in (None, *range(1, BITS + 1))
    ):
        raise ValueError(
            "shingle must be positive, distance 0 to 63 and partitions 1 to 64"
        )
    hashed = checkpoint(
        documents.select(doc_id(), *row_key(), text()).mapInArrow(
            partial(_compute_fingerprints, shingle=shingle),
            "doc_id long, id_hash long, text_hash long, fingerprint long",
        )
    )
    nodes = checkpoint(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("rows")
        )
    )
    components = connected_components(hamming_links(nodes, distance, partitions))
    duplicates = checkpoint(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR rows > 1")
        .select(
            "fingerprint",
            "least",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    min_ids = duplicates.groupBy("group").agg(F.min("least").alias("component_id"))
    labels = LookupJoin(checkpoint(min_ids), ["group"]).join(
        duplicates.drop("least"), "fingerprint"
    )
    return (
        LookupJoin(checkpoint(labels), ["fingerprint"])
        .join(hashed, spread_by="doc_id", how="left")
        .withColumn("group", F.coalesce("group", "fingerprint"))
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes = np.array(
            [simhash(doc, shingle) for doc in as_bytes(batch["text"])], np.uint64
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", hashes.view(np.int64)
        )
