"""Pack a corpus into fixed-length sequences of token ids for training.

Each pool produces one matrix, stored in Parquet with one row per sequence:

``pool``, ``sequence``
    The id of the matrix, and the row's index within it.
``capacity``, ``n_tokens``
    The sequence length, and the number of non-padding tokens.
``input_ids``, ``position_ids``
    ``capacity`` unsigned little-endian integers each. Positions restart at 0 in every segment.
    Padding is the end token at position 0.
``cu_seqlens``
    The cumulative lengths of the row's segments, from 0 to ``n_tokens``.
``segments``
    For each segment, its document's ``doc_id`` and ``text_hash`` and its ``start`` offset in it.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import offsets, concat_ranges
from tidemark.llm.best_fit import best_fit
from tidemark.llm.pools import group_by_pool, with_distribution_hash
from tidemark.llm.rows import doc_id, text
from tidemark.llm.tokens import Encoder, Vocabulary, unsigned_type
from tidemark.llm.words import as_bytes, slice_batches

CHUNK_SCHEMA = "doc_id long, lot long, text_hash long, start long, size int, ids binary"
SEQUENCE_SCHEMA = (
    "pool int, sequence int, capacity int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, segments array<struct<doc_id: long, text_hash: long, start: long>>"
)
SEGMENT_FIELDS = ["doc_id", "text_hash", "start"]


def pack_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    pool_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``capacity`` ids by best-fit decreasing.

    Only documents longer than a sequence are split, into full sequences and a remainder; no token
    is dropped. Every input row is packed, including duplicates, and ends with the end token. A null
    or empty text yields only that token. One task packs about ``pool_bytes`` of text at a time.

    Chunks of equal size are placed in ``doc_id`` order, nulls last. Ties between sequences with
    equal free space go to the most recently used one.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    texts = documents.select(doc_id(), text())
    n_pools = math.ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / pool_bytes
    )
    pad_id = Encoder(vocabulary).end_id

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or Encoder(vocabulary)
            yield _tokenize_into_chunks(batch, encoder, capacity)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, pad_id)

    chunks = (
        with_distribution_hash(texts)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(tokenize_batches, CHUNK_SCHEMA)
    )
    return group_by_pool(chunks, n_pools).applyInArrow(pack, SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Write the output of ``pack_sequences`` as Parquet. ``path`` must not already exist."""
    sequences.write.option("compression", "zstd").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read sequences written by ``write_sequences``."""
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode the token or position ids of one or more stored sequences into a training matrix."""
    rows = as_bytes(sequences[column].combine_chunks())
    itemsize = len(rows[0]) // sequences["capacity"][0].as_py()
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(len(rows), -1)


def _tokenize_into_chunks(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int
) -> pa.RecordBatch:
    ids, doc_bounds = encoder.encode(batch["text"])
    chunk_counts = -(-np.diff(doc_bounds) // capacity)
    rows = np.repeat(np.arange(len(batch)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    bounds = np.append(doc_bounds[rows] + starts, len(ids))
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ("doc_id", "lot", "text_hash")}
        | {
            "start": starts,
            "size": np.diff(bounds).astype(np.int32),
            "ids": _to_binary_array(ids, bounds),
        }
    )


def _pack_pool(chunks: pa.Table, capacity: int, pad_id: int) -> pa.Table:
    sort_keys = [
        ("size", "descending"),
        *((name, "ascending") for name in SEGMENT_FIELDS),
    ]
    (chunks,) = chunks.sort_by(sort_keys).combine_chunks().to_batches()
    sizes = chunks["size"].to_numpy()
    packing = best_fit(sizes, capacity, lambda _: capacity)
    n_sequences = len(packing.loads)

    flat_indices = concat_ranges(
        packing.bins.astype(np.int64) * capacity + packing.offsets, sizes
    )
    ids = np.full(n_sequences * capacity, pad_id, unsigned_type(pad_id))
    ids[flat_indices] = np.frombuffer(b"".join(as_bytes(chunks["ids"])), ids.dtype)
    positions = np.zeros(n_sequences * capacity, unsigned_type(capacity - 1))
    positions[flat_indices] = concat_ranges(np.zeros_like(sizes), sizes)

    segment_order = np.lexsort((packing.offsets, packing.bins))
    segment_offsets = offsets(np.bincount(packing.bins)).astype(np.int32)
    cu_seqlens = np.insert(
        (packing.offsets + sizes)[segment_order], segment_offsets[:-1], 0
    )
    segments = chunks.select(SEGMENT_FIELDS).take(segment_order).to_struct_array()
    sequence_ids = np.arange(n_sequences + 1, dtype=np.int32)
    return pa.table(
        {
            "pool": pa.repeat(chunks["pool"][0], n_sequences),
            "sequence": sequence_ids[:-1],
            "capacity": packing.capacities,
            "n_tokens": packing.loads,
            "input_ids": _to_binary_array(ids, sequence_ids * capacity),
            "position_ids": _to_binary_array(positions, sequence_ids * capacity),
            "cu_seqlens": pa.ListArray.from_arrays(
                segment_offsets + sequence_ids, cu_seqlens
            ),
            "segments": pa.ListArray.from_arrays(segment_offsets, segments),
        }
    )


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``values`` as an Arrow binary array, split at the element offsets in ``bounds``."""
    byte_offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
