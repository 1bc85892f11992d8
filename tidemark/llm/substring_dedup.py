"""Substring deduplication: remove long passages that occur more than once in a corpus.

Three Spark passes count progressively longer symbols, each on what the last left unresolved:

1. Recompression assigns every window of words an *anchor*, a high-level symbol shared by all copies
   of the window. An anchor that occurs once proves its windows unique, about ten at a time.
2. Each repeated anchor is extended to the symbol of its *span*, all the words its windows cover. A
   repeated span confirms those windows as duplicates, resolving the interior of every long repeat.
3. Where an anchor's spans differ, a repeat may end. One copy of each span is extended again, window
   by window, to find the exact word boundary.

Each pass only needs the symbols that occur once. An aggregation finds them along with the position
of one occurrence, so copies of a very frequent passage are never joined or collected together.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.llm.arrays import covered, concat_ranges, stretches
from tidemark.llm.recompression import AnchoredWindows
from tidemark.llm.rows import with_address
from tidemark.llm.words import Words, as_bytes, slice_batches, split_words

# ``start`` and ``stop`` give the half-open range of a document's windows that a symbol represents.
ANCHORS = "address long, start int, stop int, anchor long"
GROWN = f"{ANCHORS}, symbol long"
RESULT = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "removed array<struct<start: int, stop: int>>"
)
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def remove_repeated_substrings(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a duplicated sequence of ``window`` consecutive words.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, whether the match is in another document, a duplicate row or the same text. Windows
    are evaluated against the original input only. Two passages are considered equal if both their
    anchors and their extended symbols have the same 64-bit hashes.

    The result has one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``
    (the remaining words, joined by single spaces) and ``removed``, the half-open ranges of removed
    word indices. Null or empty texts have no words, and texts shorter than a window keep all of
    theirs. Each text, however long, is held fully in memory by one task.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = with_address(documents)

    anchors = texts.drop("doc_id").mapInArrow(
        partial(_emit_anchors, window=window), ANCHORS
    )
    unique_by_anchor = checkpoint(
        _merge_ranges_by_document(_filter_singleton_keys(anchors, ["anchor"]))
    )

    # All three joins reuse the same shuffle of the texts.
    candidates = texts.join(unique_by_anchor, "address", "left")
    spans = candidates.mapInArrow(partial(_emit_span_symbols, window=window), GROWN)
    unresolved = texts.join(_differing(spans), "address")
    window_symbols = unresolved.mapInArrow(
        partial(_emit_window_symbols, window=window), GROWN
    )
    unique_windows = _filter_singleton_keys(
        window_symbols, ["anchor", "symbol"]
    ).filter("start < stop")
    anchor_ranges = unique_by_anchor.select(
        "address", F.inline(F.arrays_zip("starts", "stops"))
    )
    unique_ranges = _merge_ranges_by_document(unique_windows.union(anchor_ranges))
    return texts.join(unique_ranges, "address", "left").mapInArrow(
        partial(_remove_repeated_words, window=window), RESULT
    )


def _differing(spans: DataFrame) -> DataFrame:
    """Group by document the first copy of each span whose anchor has multiple distinct spans."""
    distinct_spans = spans.groupBy("anchor", "symbol").agg(
        F.min(F.struct("address", "start", "stop")).alias("first"),
        (F.count("*") > 1).alias("shared"),
    )
    first_copies = distinct_spans.select("anchor", "first.*", "shared")
    # Avoid an anti join: append the rows of single-span anchors again so the filter drops them.
    combined = first_copies.drop("anchor").union(
        _filter_singleton_keys(first_copies, ["anchor"])
    )
    return (
        combined.groupBy(*combined.columns)
        .count()
        .filter("count = 1")
        .groupBy("address")
        .agg(F.collect_list(F.struct("start", "stop", "shared")).alias("spans"))
    )


def _filter_singleton_keys(occurrences: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-key columns of rows whose ``key`` occurs exactly once."""
    value_columns = [name for name in occurrences.columns if name not in key]
    key_counts = occurrences.groupBy(*key).agg(
        F.count("*").alias("occurrences"),
        *(F.min(name).alias(name) for name in value_columns),
    )
    return key_counts.filter("occurrences = 1").select(*value_columns)


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint window ranges into arrays, merging adjacent ranges."""
    starts = F.collect_list("start")
    stops = F.collect_list("stop")
    return ranges.groupBy("address").agg(
        F.sort_array(F.array_except(starts, stops)).alias("starts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    )


def _emit_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor occurrence, with the range of windows assigned to it."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        if len(starts := _window_starts(words, window)):
            windows = AnchoredWindows(words.hashes, starts, window)
            first, last = windows.spans()
            ranges = _to_document_ranges(batch, words, starts[first], last - first + 1)
            yield pa.record_batch(
                ranges | {"anchor": windows.anchors[first].view(np.int64)}
            )


def _emit_span_symbols(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per occurrence of a repeated anchor, with the symbol of its span."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        offsets = _word_offsets(batch["starts"], words)
        bounds = (
            offsets + batch[name].flatten().to_numpy() for name in ("starts", "stops")
        )
        is_unique = covered(*bounds, len(words.hashes))
        starts = _window_starts(words, window)
        if len(starts := starts[~is_unique[starts]]):
            windows = AnchoredWindows(words.hashes, starts, window)
            first, last = windows.spans()
            ranges = _to_document_ranges(batch, words, starts[first], last - first + 1)
            yield pa.record_batch(ranges | _symbol_columns(windows, first, last))


def _emit_window_symbols(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window in the ``spans`` column.

    Windows in a shared span are known duplicates. They get an empty range and are emitted only so
    that other windows can match them.
    """
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        offsets = _word_offsets(batch["spans"], words)
        first, stop, shared = (
            col.to_numpy(False) for col in batch["spans"].flatten().flatten()
        )
        starts = np.sort(concat_ranges(offsets + first, stop - first))
        is_repeat = covered(
            (offsets + first)[shared], (offsets + stop)[shared], len(words.hashes)
        )
        windows = AnchoredWindows(words.hashes, starts, window)
        indices = np.arange(len(starts))
        ranges = _to_document_ranges(
            batch, words, starts, np.where(is_repeat[starts], 0, 1)
        )
        yield pa.record_batch(ranges | _symbol_columns(windows, indices, indices))


def _window_starts(words: Words, window: int) -> np.ndarray:
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts() - window + 1, 0))


def _word_offsets(lists: pa.Array, words: Words) -> np.ndarray:
    """Return each text's starting word offset in the batch, repeated per element of its list."""
    return np.repeat(words.bounds[:-1], lists.value_lengths().fill_null(0).to_numpy())


def _to_document_ranges(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, sizes: np.ndarray
) -> dict:
    """Convert batch-relative window ranges to document-relative ranges."""
    row_indices = words.text_at(starts)
    doc_starts = starts - words.bounds[row_indices]
    return {
        "address": batch["address"].take(row_indices),
        "start": doc_starts.astype(np.int32),
        "stop": (doc_starts + sizes).astype(np.int32),
    }


def _symbol_columns(
    windows: AnchoredWindows, first: np.ndarray, last: np.ndarray
) -> dict:
    return {
        "anchor": windows.anchors[first].view(np.int64),
        "symbol": windows.grown(first, last).view(np.int64),
    }


def _remove_repeated_words(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        n_words = []
        n_removed = []
        kept_texts = []
        spans = []
        for words, starts in _iter_repeated_windows(batch, window):
            is_removed = covered(starts, starts + window, len(words))
            n_words.append(len(words))
            n_removed.append(np.count_nonzero(is_removed))
            kept_texts.append(
                b" ".join(
                    compress(words, (~is_removed).tolist()) if len(starts) else words
                )
            )
            spans.append([tuple(span) for span in stretches(is_removed).tolist()])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept_text": pa.array(kept_texts, pa.string()),
                "removed": pa.array(spans, SPANS),
            }
        )


def _iter_repeated_windows(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield each row's words and the window indices outside its ``starts``/``stops`` ranges."""
    unique_bounds = (
        batch[name].fill_null([]).to_numpy(False) for name in ("starts", "stops")
    )
    for content, starts, stops in zip(as_bytes(batch["text"]), *unique_bounds):
        words = content.split()
        yield words, np.flatnonzero(
            ~covered(starts, stops, max(len(words) - window + 1, 0))
        )
