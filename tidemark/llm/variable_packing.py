"""Variable-size bin packing of documents into training sequences."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.llm.arrays import offsets
from tidemark.llm.best_fit import Packing, best_fit
from tidemark.llm.pools import group_by_pool, with_distribution_hash
from tidemark.llm.rows import doc_id

PLACEMENT_SCHEMA = (
    "doc_id long, n_tokens long, start long, size int, bin_id long, offset int, "
    "capacity int, bin_tokens int"
)


def sequence_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128.0,
    attention_span: float = 32768.0,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    The cost is a fixed ``overhead`` plus a linear term and a quadratic attention term. The two
    terms are equal at ``attention_span``. An intermediate length is therefore cheapest per token.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def pack_variable(
    doc_lengths: DataFrame, costs: Mapping[int, float], pool_pieces: int = 10_000
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``) into bins of the lengths in ``costs``.

    Returns one row per piece: ``doc_id``, ``n_tokens``, the piece's ``start`` in the document and
    its ``size``, its ``bin_id`` and ``offset`` in that bin, and the bin's ``capacity`` and
    ``bin_tokens``. Only documents exceeding the maximum length are split. All input rows are kept,
    including duplicates; a row with a null or non-positive length gets size 0 and no bin.

    Equal-sized pieces are packed in id order, nulls last. Ties on remaining capacity go to the
    most recently used bin, and ties on cost go to the shortest length.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    n_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(max_length)
    )
    size = (
        F.least(F.col("n_tokens") - F.col("start"), F.lit(max_length))
        .cast("int")
        .alias("size")
    )
    documents = checkpoint(doc_lengths.select(doc_id(), n_tokens))
    pieces = with_distribution_hash(documents).withColumn("start", F.explode(starts))
    num_pools = math.ceil(pieces.count() / pool_pieces)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, costs)

    return group_by_pool(pieces.select("*", size), num_pools).applyInArrow(
        pack, PLACEMENT_SCHEMA
    )


def variable_best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> Packing:
    """Run best-fit packing with variable bin lengths. ``sizes`` must be in descending order.

    If a piece fits no open bin, a new bin is opened at the length with the lowest expected cost
    per token. The expected load counts the piece and the later pieces small enough to fit with it.
    Finally, each bin is resized to the cheapest length that holds its actual load.
    """
    lengths = sorted(costs)
    negated_sizes = -sizes.astype(np.int64)
    prefix_sums = offsets(sizes)

    def choose_capacity(piece_index: int) -> int:
        size = int(sizes[piece_index])

        def cost_per_token(length: int) -> float:
            first_to_fit = max(
                piece_index + 1, negated_sizes.searchsorted(size - length)
            )
            return costs[length] / min(
                length, size + prefix_sums[-1] - prefix_sums[first_to_fit]
            )

        return min((length for length in lengths if length >= size), key=cost_per_token)

    packing = best_fit(sizes, lengths[-1], choose_capacity)
    best_lengths = np.int32(
        [min(lengths[i:], key=costs.get) for i in range(len(lengths))]
    )
    return replace(
        packing, capacities=best_lengths[np.searchsorted(lengths, packing.loads)]
    )


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "n_tokens", "start")]
    pieces = pool.drop_columns("pool").sort_by([("size", "descending"), *tie_breakers])
    sizes = pieces["size"].to_numpy()
    packing = variable_best_fit(sizes[sizes > 0], costs)
    placement_columns = {
        "bin_id": pool["pool"][0].as_py() << 32 | packing.bins.astype(np.int64),
        "offset": packing.offsets,
        "capacity": packing.capacities[packing.bins],
        "bin_tokens": packing.loads[packing.bins],
    }
    for name, values in placement_columns.items():
        padded = np.pad(values, (0, len(sizes) - len(values)))
        pieces = pieces.append_column(name, pa.array(padded, mask=sizes == 0))
    return pieces
