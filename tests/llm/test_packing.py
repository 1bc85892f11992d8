import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import records, values
from tests.llm.texts import (
    row_multiset,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tidemark.llm.best_fit import best_fit
from tidemark.llm.packed_sequences import (
    as_matrix,
    pack_sequences,
    read_sequences,
    write_sequences,
)
from tidemark.llm.tokens import MAX_RUN_LENGTH, Encoder, count_tokens
from tidemark.llm.variable_packing import (
    pack_variable,
    sequence_costs,
    variable_best_fit,
)

LENGTHS = "doc_id long, n_tokens long"
GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return vocabulary.encoding()


@given(
    texts=st.lists(
        st.text(" \n\t\x85\u00a0\u2003\u3000aésß'漢1.<>[]", max_size=30), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encoding, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [
        [*encoding.encode_ordinary(text), encoder.end_id] for text in texts
    ]


def test_long_runs_are_encoded_losslessly(encoder, encoding):
    unspaced = "漢字、" * MAX_RUN_LENGTH
    assert encoder.encode(pa.array([unspaced]))[0][:-1].tolist() == encoding.encode(
        unspaced
    )
    runs = "y" * 300_000 + " " * 2_000_000 + "z"
    assert encoding.decode(encoder.encode(pa.array([runs]))[0][:-1].tolist()) == runs


@pytest.mark.parametrize("unit", ["the", "123", "=-=", "の漢字", "\n", "\n\n ", " "])
@pytest.mark.parametrize("size", [MAX_RUN_LENGTH + 3, 1_100_001])
def test_long_run_encoding_matches_full_text_encoding(encoder, encoding, unit, size):
    run = unit * (size // len(unit))
    text = f"a {run} b\t{run}"
    pieces = map(encoding._encode_single_piece, regex.findall(GPT2_PATTERN, text))
    assert np.array_equal(
        encoder.encode(pa.array([text]))[0][:-1], np.concatenate([*pieces])
    )


@given(st.lists(st.integers(1, 16), max_size=40))
def test_segment_tree_best_fit_matches_linear_scan(sizes):
    sizes, free_capacities = sorted(sizes, reverse=True), []
    for size in sizes:
        free = min((free for free in free_capacities if free >= size), default=16)
        free_capacities = [
            *(Counter(free_capacities) - Counter([free])).elements(),
            free - size,
        ]
    assert sorted(16 - best_fit(np.int32(sizes), 16, lambda _: 16).loads) == sorted(
        free_capacities
    )


def test_packed_sequences_round_trip_every_document(
    spark, corpus, vocabulary, encoding, folder
):
    rows = [
        *((n, generate_text(n * 7 % 90, seed=n)) for n in range(300)),
        *edge_case_documents(),
    ]
    write_sequences(
        pack_sequences(corpus(rows), vocabulary, 128, pool_bytes=150_000), folder
    )
    stored = read_sequences(spark, folder).toArrow()
    ids = as_matrix(stored)
    positions = as_matrix(stored, "position_ids")
    assert ids.shape == positions.shape == (len(stored), 128)
    assert len(stored["pool"].unique()) > 1
    assert stored["n_tokens"].to_numpy().sum() > 0.99 * ids.size

    chunks_by_doc = defaultdict(list)
    for row, sequence in enumerate(stored.to_pylist()):
        assert sequence["cu_seqlens"][-1] == sequence["n_tokens"]
        assert (ids[row, sequence["n_tokens"] :] == encoding.n_vocab).all()
        spans = pairwise(sequence["cu_seqlens"])
        for segment, (start, stop) in zip(sequence["segments"], spans, strict=True):
            assert positions[row, start:stop].tolist() == list(range(stop - start))
            assert segment["start"] % 128 == 0
            chunk = (segment["start"], tuple(ids[row, start:stop].tolist()))
            chunks_by_doc[segment["doc_id"], segment["text_hash"]].append(chunk)

    restored = Counter()
    for (doc_id, _), chunks in chunks_by_doc.items():
        *tokens, end_token = (
            token for _, chunk in sorted(set(chunks)) for token in chunk
        )
        assert end_token == encoding.n_vocab
        restored[doc_id, encoding.decode(tokens)] += len(chunks) / len(set(chunks))
    assert restored == Counter((doc_id, text or "") for doc_id, text in rows)


def test_token_count_includes_end_token(corpus, vocabulary):
    counts = count_tokens(
        corpus([(1, None), (None, ""), (2, "Hello world")]), vocabulary
    )
    assert row_multiset(counts) == Counter([(1, 1), (None, 1), (2, 3)])


def test_invalid_utf8_is_counted_as_replacement_character(frames, vocabulary, encoding):
    # The text is corrupted on purpose.
    malformed = frames.of("doc_id long, text binary", [(1, b"a\xff b")])
    expected = len(encoding.encode("a\N{REPLACEMENT CHARACTER} b")) + 1
    assert row_multiset(count_tokens(malformed, vocabulary)) == Counter([(1, expected)])


@pytest.mark.parametrize(
    ("sizes", "capacities"),
    [
        ([8, 8, 8, 8], [16, 16]),
        ([7], [8]),
        ([20, 12, 9], [32, 16]),
        ([25, 9, 7], [32, 16]),
        ([], []),
    ],
)
def test_new_bin_uses_capacity_with_lowest_cost_per_token(sizes, capacities):
    assert variable_best_fit(np.int32(sizes), COSTS).capacities.tolist() == capacities


def reference_variable_best_fit(sizes, costs):
    """Return each chunk's (bin, offset) and each bin's capacity by scanning all bins and capacities."""
    capacities = []
    loads = []
    last_used = []
    placements = []
    for chunk_index, size in enumerate(sizes):
        candidate_bins = [
            n for n in range(len(loads)) if capacities[n] - loads[n] >= size
        ]
        if candidate_bins:
            bin_index = min(
                candidate_bins, key=lambda n: (capacities[n] - loads[n], -last_used[n])
            )
        else:
            bin_index = len(loads)
            estimated_loads = {
                capacity: min(
                    capacity,
                    size
                    + sum(s for s in sizes[chunk_index + 1 :] if s <= capacity - size),
                )
                for capacity in sorted(costs)
                if capacity >= size
            }
            capacities.append(
                min(
                    estimated_loads,
                    key=lambda capacity: costs[capacity] / estimated_loads[capacity],
                )
            )
            loads.append(0)
            last_used.append(0)
        placements.append((bin_index, loads[bin_index]))
        loads[bin_index], last_used[bin_index] = loads[bin_index] + size, chunk_index
    return placements, [
        min((n for n in sorted(costs) if n >= load), key=costs.get) for load in loads
    ]


@pytest.mark.parametrize("seed", range(20))
def test_variable_best_fit_matches_reference(seed):
    rng = random.Random(seed)
    costs = {length: rng.randrange(5, 40) for length in (8, 16, 24, 32)}
    sizes = sorted(rng.choices(range(1, 33), k=rng.randrange(60)), reverse=True)
    packing = variable_best_fit(np.int32(sizes), costs)
    actual = list(zip(packing.bins, packing.offsets)), packing.capacities.tolist()
    assert actual == reference_variable_best_fit(sizes, costs)


def test_equal_size_chunks_are_placed_in_doc_id_order(frames):
    plan = pack_variable(frames.of(LENGTHS, [(None, 8), (5, 8), (3, 8)]), {32: 1.0})
    assert values(plan, "offset", "doc_id") == [(0, 3), (8, 5), (16, None)]


def test_underfilled_bin_shrinks_to_cheaper_capacity():
    packing = variable_best_fit(np.int32([10, 8, 6]), {8: 10.0, 16: 12.0})
    assert (packing.loads.tolist(), packing.capacities.tolist()) == ([16, 8], [16, 8])


def test_variable_length_packing_costs_less_than_fixed_max_length():
    rng, costs = random.Random(1), sequence_costs()
    sizes = -np.sort(
        [-min(int(rng.lognormvariate(6.5, 1)) + 1, 8192) for _ in range(3000)]
    )
    variable, fixed = (
        variable_best_fit(sizes, cost_table)
        for cost_table in (costs, {8192: costs[8192]})
    )
    assert sum(map(costs.get, variable.capacities)) < 0.95 * sum(
        map(costs.get, fixed.capacities)
    )
    assert variable.loads.sum() > 0.99 * variable.capacities.sum()


def test_every_token_is_assigned_once_to_a_correctly_sized_bin(frames):
    rows = [
        *((n, n * 5 % 70) for n in range(400)),
        (1, 5),
        (None, 9),
        (2, 3200),
        (3, 64),
    ]
    lengths = with_conflicting_columns(
        frames.of(LENGTHS, [*rows, (-1, None), (-2, -5)])
    )
    plan = pack_variable(lengths, COSTS, pool_pieces=200)
    assert row_multiset(plan, ["doc_id", "start", "size"]) == Counter(
        (doc_id, start, min(32, n_tokens - start))
        for doc_id, n_tokens in [*rows, (-1, 0), (-2, 0)]
        for start in range(0, n_tokens or 1, 32)
    )
    bins = defaultdict(list)
    for chunk in records(plan.sort("offset")):
        bins[chunk["bin_id"]].append(chunk)
    assert {chunk["size"] for chunk in bins.pop(None)} == {0}
    for chunks in bins.values():
        *offsets, load = np.cumsum([0, *(chunk["size"] for chunk in chunks)])
        assert [chunk["offset"] for chunk in chunks] == offsets
        expected_capacity = min(length for length in COSTS if length >= load)
        assert {(chunk["capacity"], chunk["bin_tokens"]) for chunk in chunks} == {
            (expected_capacity, load)
        }
    assert row_multiset(
        pack_variable(lengths.repartition(5), COSTS, pool_pieces=200)
    ) == row_multiset(plan)


def test_null_id_rows_are_distributed_across_pools(frames):
    plan = pack_variable(frames.of(LENGTHS, [(None, 8)] * 2000), COSTS, pool_pieces=200)
    assert (
        max(row_multiset(plan.selectExpr("shiftright(bin_id, 32) AS pool")).values())
        < 300
    )


def test_empty_input_returns_no_sequences(corpus, vocabulary):
    assert pack_sequences(corpus([]), vocabulary).isEmpty()
    assert pack_variable(count_tokens(corpus([]), vocabulary), COSTS).isEmpty()
