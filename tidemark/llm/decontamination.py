"""Detect documents that contain benchmark items, including partial and fuzzy matches.

The corpus is scanned once, regardless of benchmark size. A bounded-size Bloom filter selects the
excerpts that could contain a match, and these are shuffled to the tasks that index the items. Each
task embeds item-sized windows using random walks, generates candidates from sampled coordinates of
the embeddings, and verifies them by edit distance.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.llm.arrays import offsets, concat_ranges
from tidemark.llm.passage_index import (
    MAX_PASSAGE_WORDS,
    Match,
    MatchConfig,
    NgramBloomFilter,
    grams,
    search_passages,
)
from tidemark.llm.rows import ROW_KEY, doc_id, row_key, text, exclude_documents
from tidemark.llm.words import Words, slice_batches, split_term_parts

# Target number of item words indexed per task, and minimum number of excerpt words searched.
BLOCK_WORDS, MIN_LANE_WORDS = 2**21, 2**13
CELLS_PER_WORD, MAX_SIEVE_CELLS = 32, 2**22
DOCUMENT = ("doc_id", *ROW_KEY)
ITEM = ("item_id", "item_hash", "item_words")
MATCHES = pa.schema(
    dict.fromkeys((*DOCUMENT, *ITEM, "length", "first", "distance", "stop"), pa.int64())
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Each row has the document's ``doc_id`` and ``ROW_KEY``, the ``item_id``, and the number
    (``length``) and fraction (``share``) of the item's words covered by verified passages. The edit
    ``distance`` and end word offset ``stop`` come from the longest passage, with ties broken by
    smallest distance and then earliest position.

    Every item with at least one word is searched for, so filter on ``length`` if short items are
    just common phrases. Null or empty items and documents never match, and duplicate rows count
    once. Each text is loaded in full by the task that reads it, however long it is.
    """
    distinct_items = benchmark.select(F.col("item_id").cast("long"), text()).distinct()
    items = checkpoint(
        distinct_items.withColumn("item_hash", F.xxhash64("text")).mapInArrow(
            partial(_items_by_length, matching=matching),
            "item_id long, item_hash long, item_words long, length long, words array<long>",
        )
    )
    item_words = _words_by_length(items)
    excerpts = checkpoint(
        documents.select(doc_id(), *row_key(), text()).mapInArrow(
            partial(
                _extract_excerpts, sieve=_build_prefilter(items, item_words, matching)
            ),
            "doc_id long, id_hash long, text_hash long, start long, length long, words array<long>",
        )
    )

    # Build a task grid per passage length: partition items into blocks and excerpts into lanes.
    n_blocks = {
        length: math.ceil(n_words / block_words)
        for length, n_words in item_words.items()
    }
    n_lanes = {
        length: math.ceil(
            n_words / max(item_words[length] / n_blocks[length], MIN_LANE_WORDS)
        )
        for length, n_words in _words_by_length(excerpts).items()
    }
    tile_key = ("length", "block", "lane")
    item_groups = _replicate_across_grid(
        items, ITEM, "block", n_blocks, "lane", n_lanes
    ).groupBy(*tile_key)
    excerpt_groups = _replicate_across_grid(
        excerpts.distinct(), (*ROW_KEY, "start"), "lane", n_lanes, "block", n_blocks
    )
    passages = item_groups.cogroup(excerpt_groups.groupBy(*tile_key)).applyInArrow(
        partial(_search_tile, matching=matching), from_arrow_schema(MATCHES)
    )

    covered_positions = F.sequence("first", F.col("first") + F.col("length") - 1)
    matches = passages.groupBy(*DOCUMENT, *ITEM).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(covered_positions)))).alias(
            "length"
        ),
        F.min(F.struct(-F.col("length"), "distance", "stop")).alias("best"),
    )
    coverage = (F.col("length") / F.col("item_words")).alias("share")
    best_match_cols = (
        F.col("best")[name].cast("int").alias(name) for name in ("distance", "stop")
    )
    return matches.select(*DOCUMENT, "item_id", "length", coverage, *best_match_cols)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and a ``find_benchmark_matches`` summary for each row.

    The summary has the sorted ``item_ids``, the minimum ``distance``, and the maximum ``length``
    and ``share``. Items with a null id still count as contamination, but are not listed.
    """
    matches = find_benchmark_matches(documents, benchmark, matching, block_words)
    summaries = matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
        F.max("length").alias("length"),
        F.max("share").alias("share"),
    )
    return (
        LookupJoin(checkpoint(summaries), ROW_KEY)
        .join(documents.select(doc_id(), *row_key()), spread_by="text_hash", how="left")
        .select(
            "doc_id",
            F.col("distance").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            "distance",
            "length",
            "share",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, matching, block_words)
    )


def _words_by_length(df: DataFrame) -> dict[int, int]:
    """Collect the total word count per passage length (at most ``MAX_PASSAGE_WORDS`` rows)."""
    return dict(df.groupBy("length").agg(F.sum(F.size("words"))).collect())


def _build_prefilter(
    items: DataFrame, item_words: Mapping[int, int], matching: MatchConfig
) -> NgramBloomFilter:
    n_cells = min(CELLS_PER_WORD * sum(item_words.values()) + 1, MAX_SIEVE_CELLS)

    def compute_filter_bits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                words = _as_words(batch["words"].filter(lengths == length))
                cell_bits = NgramBloomFilter.marks(
                    grams(words.hashes, length), length, n_cells
                )
                yield pa.record_batch(
                    [arr.view(np.int64) for arr in cell_bits], ["cell", "bits"]
                )

    bits_by_cell = (
        items.mapInArrow(compute_filter_bits, "cell long, bits long")
        .groupBy("cell")
        .agg(F.bit_or("bits"))
    )
    cell_idx, bits = (column.to_numpy() for column in bits_by_cell.toArrow().columns)
    cells = np.zeros(n_cells, np.uint64)
    cells[cell_idx] = bits.view(np.uint64)
    return NgramBloomFilter(cells, sorted(item_words), matching)


def _replicate_across_grid(
    df: DataFrame,
    key: Iterable[str],
    own: str,
    own_counts: Mapping[int, int],
    other: str,
    other_counts: Mapping[int, int],
) -> DataFrame:
    """Hash-partition rows along the ``own`` grid axis and replicate them along ``other``."""

    def axis_size(counts: Mapping[int, int]) -> Column:
        literals = ", ".join(
            str(counts.get(length, 0)) for length in range(MAX_PASSAGE_WORDS + 1)
        )
        return F.expr(f"array({literals})")[F.col("length")]

    return (
        df.where(axis_size(other_counts) > 0)
        .withColumn(own, F.pmod(F.hash(*key), axis_size(own_counts)))
        .withColumn(other, F.explode(F.sequence(F.lit(0), axis_size(other_counts) - 1)))
    )


def _items_by_length(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Tokenize each item and emit its word hashes once per passage length."""
    for batch in slice_batches(batches):
        words = split_term_parts(batch["text"])
        counts = words.counts()
        pairs = [
            (item, n)
            for item, count in enumerate(counts)
            for n in matching.passages(count)
        ]
        rows, lengths = np.array(pairs, np.int64).reshape(-1, 2).T
        metadata = (
            batch.drop_columns("text")
            .take(rows)
            .append_column("item_words", counts[rows])
        )
        yield _with_words(metadata, lengths, words, words.bounds[rows], counts[rows])


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], sieve: NgramBloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_term_parts(batch["text"])
        for length, starts, stops in sieve.excerpts(words):
            rows = words.text_at(starts)
            metadata = batch.drop_columns("text").take(rows)
            metadata = metadata.append_column("start", starts - words.bounds[rows])
            yield _with_words(
                metadata, np.full(len(rows), length), words, starts, stops - starts
            )


def _with_words(
    batch: pa.RecordBatch,
    lengths: np.ndarray,
    words: Words,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    hashes = words.hashes[concat_ranges(starts, sizes)].view(np.int64)
    hash_lists = pa.ListArray.from_arrays(offsets(sizes), hashes)
    return batch.append_column("length", pa.array(lengths)).append_column(
        "words", hash_lists
    )


def _as_words(hash_lists: pa.Array) -> Words:
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    return Words(hashes, offsets(hash_lists.value_lengths().to_numpy()))


def _search_tile(
    items: pa.Table, excerpts: pa.Table, *, matching: MatchConfig
) -> pa.Table:
    if not len(items) or not len(excerpts):
        return MATCHES.empty_table()
    # Sort for determinism: a retried task must verify the same spans.
    excerpts = excerpts.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
    items, length = items.sort_by("item_hash"), items["length"][0].as_py()
    patterns, texts = (
        _as_words(table["words"].combine_chunks()) for table in (items, excerpts)
    )
    match_rows = np.array(
        list(search_passages(patterns, length, texts, matching)), np.int64
    )
    matches = Match(*match_rows.reshape(-1, len(Match._fields)).T.copy())
    stops = excerpts["start"].to_numpy()[matches.text] + matches.stop
    documents = excerpts.select(DOCUMENT).take(matches.text)
    matched_items = items.select([*ITEM, "length"]).take(matches.item)
    columns = [
        *documents.columns,
        *matched_items.columns,
        matches.first,
        matches.distance,
        stops,
    ]
    return pa.table(columns, MATCHES)
