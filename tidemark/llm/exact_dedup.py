"""Exact text deduplication using Patricia tries.

Each map task pre-aggregates its texts in a trie, so even a huge duplicate group emits only a few
rows. These are partitioned by length and content hash and merged in a second trie, whose terminal
nodes hold each text's canonical id. A full trie spills subtrees into Spark's shuffle, and Spark's
sort delivers them one at a time, so tasks do not need to manage their own spill files.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.llm.patricia import Entry, merge_entries
from tidemark.llm.rows import ROW_KEY, doc_id, deduplicate_by_group, row_key, text
from tidemark.llm.words import SLICE_BYTES, as_bytes, slice_batches

Keep = Literal["smallest", "largest"]

TRIE_BYTES = 32 * 2**20
SUBTREES = 256
ENTRY_SCHEMA = "subtree int, text binary, smallest long, copies long"
ENTRY_ARROW_TYPE = pa.struct(
    {
        "subtree": pa.int32(),
        "text": pa.binary(),
        "smallest": pa.int64(),
        "copies": pa.int64(),
    }
)


def exact_duplicates(
    documents: DataFrame,
    keep: Keep = "smallest",
    ignore_case: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, after lowercasing A-Z if ``ignore_case``; null equals empty.
    ``keep_id`` is the smallest or largest id in the group, and is null only if every id is null.
    ``kept`` is true for every row with that id, even if the id is duplicated.
    Invalid UTF-8 is first replaced with U+FFFD. Even a very long text is loaded in full by one task.
    """
    members = _assign_duplicate_groups(documents, keep, ignore_case, trie_bytes)
    return members.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame,
    keep: Keep = "smallest",
    ignore_case: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Keep one canonical row per ``exact_duplicates`` group, preserving all columns."""
    members = _assign_duplicate_groups(documents, keep, ignore_case, trie_bytes)
    dedup_cols = F.col("text_sha256").alias("group"), F.col("kept").alias("owner")
    return deduplicate_by_group(
        documents, members.filter("group_size > 1").select(*ROW_KEY, *dedup_cols)
    )


def _assign_duplicate_groups(
    documents: DataFrame, keep: Keep, ignore_case: bool, trie_bytes: int
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")

    def apply_keep_order(id_col: Column) -> Column:
        """Tries keep the minimum id; bitwise NOT reverses the order and is its own inverse."""
        return id_col if keep == "smallest" else F.bitwise_not(id_col)

    duplicate_groups = (
        documents.select(text(), apply_keep_order(doc_id()).alias("smallest"))
        .mapInArrow(
            partial(_merge_before_shuffle, ignore_case=ignore_case, budget=trie_bytes),
            ENTRY_SCHEMA,
        )
        .repartition(F.length("text"), F.xxhash64("text"))
        .sortWithinPartitions("subtree")
        .mapInArrow(partial(_merge_after_shuffle, budget=trie_bytes), ENTRY_SCHEMA)
        .select(F.sha2("text", 256), apply_keep_order(F.col("smallest")), "copies")
        .toDF("text_sha256", "keep_id", "group_size")
    )
    # The tries determine equality. The digest is only the join key from each row to its group.
    hashed_docs = documents.select(doc_id(), *row_key(), text()).mapInArrow(
        partial(_hash_texts, ignore_case=ignore_case),
        "doc_id long, id_hash long, text_hash long, text_sha256 string",
    )
    return (
        LookupJoin(checkpoint(duplicate_groups), ["text_sha256"])
        .join(checkpoint(hashed_docs), spread_by="doc_id", how="left")
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )


def _merge_before_shuffle(
    batches: Iterable[pa.RecordBatch], ignore_case: bool, budget: int
) -> Iterator[pa.RecordBatch]:
    entries = (
        Entry(xxhash.xxh3_64_intdigest(content) % SUBTREES, content, identifier, 1)
        for batch in slice_batches(batches)
        for content, identifier in zip(
            _text_bytes(batch, ignore_case), batch["smallest"].to_pylist()
        )
    )
    return _as_batches(merge_entries(entries, budget))


def _merge_after_shuffle(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition and emit only duplicated texts; unique rows are already canonical."""
    entries = (
        Entry(*row.values())
        for batch in slice_batches(batches)
        for row in batch.to_pylist()
    )
    return _as_batches(
        entry for entry in merge_entries(entries, budget) if entry.copies > 1
    )


def _as_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += len(entry.content)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, ENTRY_ARROW_TYPE))
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, ENTRY_ARROW_TYPE))


def _hash_texts(
    batches: Iterable[pa.RecordBatch], ignore_case: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        digests = [
            hashlib.sha256(data).hexdigest() for data in _text_bytes(batch, ignore_case)
        ]
        yield batch.drop_columns("text").append_column("text_sha256", pa.array(digests))


def _text_bytes(batch: pa.RecordBatch, ignore_case: bool) -> Iterable[bytes]:
    return as_bytes(pc.ascii_lower(batch["text"]) if ignore_case else batch["text"])
