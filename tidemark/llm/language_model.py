"""Train a probabilistic suffix tree on a corpus and score texts with it.

Only the frequent contexts are broadcast to all tasks. Their counts, which cover the whole
vocabulary and every token that follows them, stay in a table that is sharded by token.

The rare contexts would take more space than the corpus, so they are not stored. Each token is
shuffled once, with its context, to the shard of its branch, whether it is used for training,
scoring or both. The shard looks up the frequent-context counts it needs, counts and tests its
branches, and scores its tokens. Shards are processed in sequential waves, so only part of the
shuffle data is on disk at any time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.llm.arrays import changes, offsets, ranked, run_bounds
from tidemark.llm.branches import ANCHOR, OLDER, Branches, GramSharding
from tidemark.llm.parcels import PayloadFormat, pack_table, unpack_table
from tidemark.llm.rows import doc_id, text
from tidemark.llm.shuffles import checkpoint_and_release
from tidemark.llm.suffix_tree import (
    CONTEXT_COLUMNS,
    ROOT,
    SAMPLED_ONE_IN,
    TRANSITION,
    ContextTree,
    CountIndex,
    Counts,
    States,
    frequent_contexts,
    tokenize,
)
from tidemark.llm.words import slice_batches
from tidemark.session import get_max_shuffle_partitions

# Contexts that precede this fraction of all tokens are broadcast, and up to this many words are
# dictionary-encoded for the shuffle. Neither setting affects the states or the scores.
COMMON_SHARE, LISTED_WORDS = 2e-5, 2**20
MIN_SHARDS = 16
# A task holds the counts of one shard in memory and streams the tokens of one lane (salt bucket).
COUNTS_PER_SHARD = 1_000_000
TOKENS_PER_LANE = 16_000_000
# A task holds the n-grams of one branch shard in memory.
GRAMS_PER_SHARD = 750_000
WAVES = 2
# A task merges its buffered counts whenever there are more than this many.
WAITING_COUNTS = 2**20

COUNTS = PayloadFormat(("<u8", "<i4", "<i8"))  # token, context, count
PAIRS = PayloadFormat(("<u8", "<i4"))  # token, anchor
SUMS = PayloadFormat(
    ("<i4", "<i4", "<f8", "<f8")
)  # row, known tokens, base score, score

CONTEXTS = ", ".join(f"{name} long" for name in CONTEXT_COLUMNS)
EVIDENCE = "context int, total long, followers long, log_ratio double"
FOUND_STATES = "n_states long, anchors array<long>"
# A slice of texts is shuffled as one payload ("parcel") per shard, plus one row manifest ("cover").
COVER = pa.struct(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "n_tokens": pa.int64()}
)
MAIL_LAYOUT = pa.schema(
    {
        "shard": pa.int32(),
        "lane": pa.int32(),
        "slice": pa.int64(),
        "parcel": pa.binary(),
        "cover": pa.list_(COVER),
    }
)
MAIL = from_arrow_schema(MAIL_LAYOUT)
SUMMED = ("n_known", "base_score", "score")
SCORES = (
    "slice long, doc_id long, text_hash long, n_tokens long, "
    "n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds that decide which contexts become states; see ``train_suffix_tree``."""

    depth: int
    min_share: float
    penalty: float
    min_count: int

    def least(self, train_tokens: int) -> float:
        """Return the minimum number of occurrences required of a state."""
        return max(self.min_count, self.min_share * train_tokens)


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning of tokens into shards. ``lanes`` is the number of salt buckets per shard."""

    lanes: np.ndarray

    @classmethod
    def sized_for(
        cls, n_counts: int, n_tokens: int, frequent_tokens: pd.Series, uses: pd.Series
    ) -> Self:
        """Scale shards with the model size, and lanes with the much faster-growing shuffle volume.

        Shards with ``frequent_tokens`` get more lanes, in proportion to the counts in ``uses``.
        """
        n_shards = max(MIN_SHARDS, math.ceil(n_counts / COUNTS_PER_SHARD))
        shard_ids = cls._homes(frequent_tokens.to_numpy().view(np.uint64), n_shards)
        mean_load = n_tokens / n_shards
        loads = mean_load + np.bincount(shard_ids.astype(np.int64), uses, n_shards)
        return cls((loads // min(mean_load, TOKENS_PER_LANE)).astype(np.int32))

    def address(self, shard: int, number: int) -> dict[str, int]:
        """Return a shard's routing keys for slice ``number``, salted by its partition id only."""
        partition_id = number % 2**32
        return {
            "shard": shard,
            "lane": partition_id % int(self.lanes[shard]),
            "slice": number,
        }

    def mail(
        self, number: int, payload_format: PayloadFormat, *columns: np.ndarray
    ) -> list[dict]:
        """Build one message per shard. The first column must hold tokens in ascending order."""
        shard_ids = self._homes(columns[0], len(self.lanes))
        return [
            self.address(int(shard_ids[start]), number)
            | {
                "parcel": payload_format.pack(
                    *(column[start:stop] for column in columns)
                )
            }
            for start, stop in pairwise(run_bounds(shard_ids))
        ]

    @staticmethod
    def _homes(tokens: np.ndarray, shards: int) -> np.ndarray:
        """Range-partition token hashes into shards, so sorted tokens are also sorted by shard."""
        return (tokens >> 32) * shards >> 32


class ShardScorer:
    """Scores one branch shard's n-grams (``mail``), given the ``responses`` to its count lookups."""

    def __init__(
        self,
        mail: pa.Table,
        responses: pa.Table,
        states: States,
        branching: GramSharding,
        pruning: PruningConfig,
    ) -> None:
        self.mail, self.states = mail, states
        self.grams, self.slices = _unpack_messages(mail, OLDER + branching.depth + 1)
        self.counts, _ = _unpack_messages(responses, branching.depth + 1)
        pairs, self.pair_of = ranked(branching.pair_keys(self.grams)[1])
        self.anchors = pairs % len(branching.lengths)

        anchor_counts = np.where(self.anchors == ROOT, self.counts[-1], self.counts[0])
        anchor_probs = anchor_counts / np.maximum(states.totals, 1)[self.anchors]
        observations = self.grams[:-1], self.pair_of, self.grams[-1] & 1 > 0
        min_count = pruning.least(states.totals[ROOT])
        self.branches = Branches(
            *observations, anchor_probs, min_count, pruning.penalty
        )

    def found_states(self) -> pa.Table:
        """Return one row with the number of rare states and the anchors that have any."""
        anchors = pd.unique(self.grams[ANCHOR, self.branches.in_states()]).view(
            np.int64
        )
        return pa.table(
            {"n_states": [self.branches.count_states()], "anchors": [anchors]}
        )

    def scores(self) -> pa.Table:
        """Return each slice's per-row partial sums, and its manifest if this shard received it."""
        base_log_probs = np.log10(self.states.base_probabilities(self.counts[-1]))[
            self.pair_of
        ]
        probs = self.branches.probabilities(
            self.states.probabilities(self.anchors, self.counts)
        )
        terms = (
            (self.counts[-1] > 0)[self.pair_of].astype(np.int32),
            base_log_probs,
            np.log10(probs),
        )
        shard = self.mail["shard"][0].as_py()
        messages = []
        for slice_id, span in self.slices.items():
            rows = np.cumsum(self.grams[-1, span] >> 1)
            starts = np.flatnonzero(changes(rows))
            payload = SUMS.pack(
                rows[starts], *(np.add.reduceat(t[span], starts) for t in terms)
            )
            messages.append({"shard": shard, "slice": slice_id, "parcel": payload})
        manifests = self.mail.filter(self.mail["cover"].is_valid()).cast(MAIL_LAYOUT)
        return pa.Table.from_batches(
            [_to_message_batch(messages), *manifests.to_batches()]
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A model fitted to ``texts``: its frequent ``states`` and one ``counts`` payload per shard."""

    texts: DataFrame
    pruning: PruningConfig
    states: States
    shards: ShardLayout
    counts: DataFrame
    branching: GramSharding

    @property
    def train_tokens(self) -> int:
        """The number of tokens that the model was trained on."""
        return int(self.states.totals[ROOT])

    def count_states(self) -> int:
        """Count all states, frequent and rare, including the root."""
        n_rare = (
            self._rare_states(self.states.retained).agg(F.sum("n_states")).first()[0]
            or 0
        )
        return int(self.states.retained.sum()) + n_rare

    def score(self, documents: DataFrame | None = None) -> DataFrame:
        """Score each row's full text, conditioning every token on the longest preceding state.

        The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
        (the log10 probability of the text) and ``base_score`` (the same under the root alone). A
        null or empty text consists of just the end token. A very long text is held entirely in
        memory by the task that reads it.

        By default, this scores all of the model's input documents, including those excluded from
        training. Scoring other ``documents`` costs about as much as training, because their
        frequent contexts must be split too.
        """
        if documents is not None:
            train_df = self.texts.where("learns").withColumn("text_hash", F.lit(None))
            return _fit_model(
                train_df.union(_prepare_texts(documents, F.lit(False))), self.pruning
            ).score()

        results = self._visits(
            self.texts, np.ones_like(self.states.retained), ShardScorer.scores, MAIL
        )
        sums = (
            df.groupBy("slice").applyInArrow(_merge_partial_sums, SCORES)
            for df in results
        )
        wave_scores = [
            checkpoint_and_release(df.dropna(subset="text_hash")) for df in sums
        ]
        return reduce(_add_wave_scores, wave_scores).select(
            "doc_id", "n_tokens", *SUMMED
        )

    def with_anchors(self) -> Self:
        """Return a copy that also retains each frequent context that a rare state extends."""
        totals = self.states.totals
        retained = self.states.retained.copy()
        candidates = ~retained & (totals >= self.pruning.least(self.train_tokens))
        if (
            candidates := candidates & (self.branching.lengths < self.pruning.depth)
        ).any():
            anchors = (
                self._rare_states(candidates).select(F.explode("anchors")).distinct()
            )
            retained[anchors.toArrow()[0].to_numpy()] = True
        states = replace(
            self.states, retained=self.states.tree.with_ancestors(retained)
        )
        return replace(self, states=states)

    def _rare_states(self, anchors: np.ndarray) -> DataFrame:
        results = self._visits(
            self.texts.where("learns"), anchors, ShardScorer.found_states, FOUND_STATES
        )
        return reduce(DataFrame.union, map(checkpoint_and_release, results))

    def _visits(
        self,
        texts: DataFrame,
        anchors: np.ndarray,
        shard_fn: Callable[[ShardScorer], pa.Table],
        schema: StructType | str,
    ) -> Iterator[DataFrame]:
        """Yield each wave's ``shard_fn`` output for the tokens after the selected ``anchors``."""
        states = self.states
        shards = self.shards
        branching = self.branching
        pruning = self.pruning

        def request_counts(messages: pa.Table) -> pa.Table:
            vocabulary, keys = branching.pair_keys(_unpack_messages(messages, OLDER)[0])
            keys.sort()
            word_ids, anchor_ids = np.divmod(
                keys.compress(changes(keys)), len(branching.lengths)
            )
            requests = shards.mail(
                messages["shard"][0].as_py(), PAIRS, vocabulary[word_ids], anchor_ids
            )
            return pa.Table.from_batches([_to_message_batch(requests)])

        def process_shard(messages: pa.Table, responses: pa.Table) -> pa.Table:
            return shard_fn(
                ShardScorer(messages, responses, states, branching, pruning)
            )

        fraction = (
            1
            if anchors[ROOT]
            else min(states.totals[anchors].sum() / self.train_tokens, 1)
        )
        n_waves = math.ceil(WAVES * fraction)
        for start, stop in pairwise(
            branching.shards * wave // n_waves for wave in range(n_waves + 1)
        ):
            n_partitions = min(
                stop - start, get_max_shuffle_partitions(texts.sparkSession)
            )
            emit = partial(
                _emit_shard_messages,
                states.tree,
                branching,
                anchors,
                range(start, stop),
            )
            # Sums are matched to rows by position, so a retried task must produce the same slices.
            sorted_texts = texts.sortWithinPartitions("doc_id", "learns", "text")
            # Both consumers of the messages reuse the same shuffle.
            messages = sorted_texts.mapInArrow(emit, MAIL).repartitionById(
                n_partitions, "shard"
            )
            requests = _attach_shard_payloads(
                messages.groupBy("shard").applyInArrow(request_counts, MAIL),
                self.counts,
            )
            responses = requests.mapInArrow(
                partial(_lookup_pair_counts, states.tree, pruning.depth), MAIL
            )
            grouped_responses = responses.repartitionById(
                n_partitions, "shard"
            ).groupBy("shard")
            yield messages.groupBy("shard").cogroup(grouped_responses).applyInArrow(
                process_shard, schema
            )


def train_suffix_tree(
    documents: DataFrame,
    depth: int = 3,
    min_share: float = 0.0,
    penalty: float = 2.0,
    min_count: int = 2,
    learn_from: Column | None = None,
) -> SuffixTreeModel:
    """Train a model on all texts, or on the rows that match the ``learn_from`` predicate.

    A text is tokenized into its words, with A-Z lowercased, followed by an end token.

    A context of up to ``depth`` tokens becomes a state if it occurs at least ``min_count`` times
    and passes a divergence test: its count times the Kullback-Leibler divergence of its next-token
    distribution from its parent's must exceed ``penalty`` nats per distinct next token. The
    suffixes of a state are states too. The number of states is unbounded; for a smaller model, set
    ``min_share`` to the fraction of all tokens that a context must precede.

    Rows are not deduplicated. A model trained on no rows gives every text a score of 0.
    """
    if depth < 1 or min_count < 1 or not 0 <= min_share <= 1:
        raise ValueError(
            "depth and min_count must be positive, and min_share from 0 to 1"
        )
    texts = _prepare_texts(documents, F.lit(True) if learn_from is None else learn_from)
    return _fit_model(texts, PruningConfig(depth, min_share, penalty, min_count))


def _prepare_texts(documents: DataFrame, is_training: Column) -> DataFrame:
    """Select the model's input columns. A row is scored unless its ``text_hash`` is set to null."""
    derived_columns = F.xxhash64(text()).alias("text_hash"), is_training.eqNullSafe(
        True
    ).alias("learns")
    return documents.select(doc_id(), *derived_columns, text())


def _fit_model(texts: DataFrame, pruning: PruningConfig) -> SuffixTreeModel:
    tree, lengths, shards, n_tokens = _build_context_tree(
        texts.select("text"), pruning.depth, COMMON_SHARE
    )

    def merge_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, counts = _merge_shard_counts(batches)
        yield _to_message_batch(
            [{"shard": shard, "parcel": COUNTS.pack(*counts.columns())}]
        )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, counts = _merge_shard_counts(batches)
        payload = COUNTS.pack(*counts.with_suffixes(tree).columns())
        routing = {"shard": np.int32([shard]), "lanes": np.int32([shards.lanes[shard]])}
        yield pa.record_batch(routing | {"parcel": [payload]})

    counts = checkpoint_and_release(
        texts.where("learns")
        .select("text")
        .mapInArrow(partial(_count, tree=tree, shards=shards), MAIL)
        .groupBy("shard", "lane")
        .applyInArrow(merge_lane, MAIL)
        .groupBy("shard")
        .applyInArrow(merge_shard, "shard int, lanes int, parcel binary")
    )
    n_branch_shards = max(MIN_SHARDS, math.ceil(n_tokens / GRAMS_PER_SHARD))
    branching = GramSharding(
        pruning.depth, lengths, _top_words(counts, shards), n_branch_shards
    )
    states = _select_states(tree, counts, pruning)
    return SuffixTreeModel(
        texts, pruning, states, shards, counts, branching
    ).with_anchors()


def _build_context_tree(
    texts: DataFrame, depth: int, min_share: float
) -> tuple[ContextTree, np.ndarray, ShardLayout, int]:
    """Return the tree of frequent contexts, their lengths, the shard layout and the token count.

    The tree includes every context with a relative frequency of at least ``min_share``. Each slice
    emits the contexts that reach half that frequency locally. The omitted occurrences add up to
    less than the other half, so a context that reaches the threshold has at least half of it
    emitted. This leaves at most ``2 * depth / min_share`` contexts, which bounds the data that is
    collected and broadcast.
    """

    def emit_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from frequent_contexts(
                tokenize(batch["text"]).hashes, depth, min_share / 2
            )

    candidates = texts.mapInArrow(emit_candidates, CONTEXTS).groupBy(
        "length", "name", "parent", "oldest"
    )
    context_counts = checkpoint_and_release(
        candidates.agg(F.sum("count").alias("count"))
    )
    length, count = F.col("length"), F.col("count")
    sizes = context_counts.agg(
        F.sum(F.when(length == 0, count)), F.count_if(length == TRANSITION)
    )
    n_tokens, n_sampled = sizes.fillna(1).first()
    frequent = context_counts.where((length > 0) & (count >= n_tokens * min_share / 2))
    contexts = frequent.toArrow().to_pandas().sort_values(["length", "name"])

    context_keys = np.append(0, contexts["name"])
    parents = pd.Index(context_keys).get_indexer(np.append(0, contexts["parent"]))
    unigrams = contexts[contexts["length"] == 1]
    shards = ShardLayout.sized_for(
        n_sampled * SAMPLED_ONE_IN, n_tokens, unigrams["oldest"], unigrams["count"]
    )
    tree = ContextTree(np.append(0, contexts["oldest"]).view(np.uint64), parents)
    return tree, np.append(0, contexts["length"]), shards, n_tokens


def _top_words(counts: DataFrame, shards: ShardLayout) -> np.ndarray:
    """Return up to ``LISTED_WORDS`` words, most frequent first, with an equal quota per shard."""
    words_per_shard = LISTED_WORDS // len(shards.lanes)

    def select_top_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            tokens, contexts, frequencies = COUNTS.unpack(row["parcel"])
            unigrams = np.flatnonzero(contexts == ROOT)
            top = unigrams[
                np.argsort(-frequencies[unigrams], kind="stable")[:words_per_shard]
            ]
            yield pa.record_batch(
                {"word": tokens[top].view(np.int64), "uses": frequencies[top]}
            )

    top_words = counts.mapInArrow(select_top_words, "word long, uses long").toArrow()
    by_frequency = top_words.sort_by([("uses", "descending"), ("word", "ascending")])
    return by_frequency["word"].to_numpy().view(np.uint64)


def _select_states(
    tree: ContextTree, counts: DataFrame, pruning: PruningConfig
) -> States:
    """Apply the pruning tests to the exact counts, summing the divergence across all shards."""
    partial_stats = counts.mapInArrow(
        partial(_partial_divergences, tree=tree), EVIDENCE
    )
    names = ("total", "followers", "log_ratio")
    sums = partial_stats.groupBy("context").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    stats = sums.toArrow().to_pandas().set_index("context")
    stats = stats.reindex(range(len(tree.parents)), fill_value=0)
    totals, followers, log_ratios = (stats[name].to_numpy() for name in names)

    safe_totals = np.maximum(totals, 1)
    gains = log_ratios - totals * np.log(safe_totals / safe_totals[tree.parents])
    selected = (totals >= pruning.least(totals[ROOT])) & (
        gains > pruning.penalty * followers
    )
    return States(tree, totals, followers, tree.with_ancestors(selected))


def _add_wave_scores(scores: DataFrame, wave: DataFrame) -> DataFrame:
    """Add the partial sums of another wave, which are identical for rows with the same text."""
    join_keys = ["text_hash", "n_tokens"]
    wave_sums = wave.groupBy(*join_keys).agg(
        *(F.max(name).alias(f"more_{name}") for name in SUMMED)
    )
    joined = LookupJoin(checkpoint(wave_sums), join_keys).join(
        scores, spread_by="slice"
    )
    updated = joined.withColumns(
        {name: F.col(name) + F.col(f"more_{name}") for name in SUMMED}
    )
    return updated.select(*scores.columns)


def _attach_shard_payloads(mail: DataFrame, shard_payloads: DataFrame) -> DataFrame:
    """Replicate each shard's payload to all its lanes, sorted ahead of each lane's messages."""
    lanes = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    return (
        mail.unionByName(shard_payloads.select("shard", lanes, "parcel"), True)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", F.asc_nulls_first("slice"))
    )


def _count(
    batches: Iterable[pa.RecordBatch], tree: ContextTree, shards: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Count the (token, longest preceding context) pairs in each slice."""
    for slice_id, batch in _enumerate_slices(batches):
        words = tokenize(batch["text"])
        contexts = tree.longest(words.hashes)
        vocabulary, ranks = words.ranked()
        pairs, counts = np.unique(ranks << 32 | contexts, return_counts=True)
        tokens = vocabulary[pairs >> 32]
        contexts = pairs.astype(np.int32)
        yield _to_message_batch(shards.mail(slice_id, COUNTS, tokens, contexts, counts))


def _merge_shard_counts(batches: Iterable[pa.RecordBatch]) -> tuple[int, Counts]:
    """Sum count payloads from a single shard, and return the shard id and the merged counts."""
    parts, n_buffered = [], 0
    for row in _iter_rows(batches):
        if n_buffered > WAITING_COUNTS:
            parts = [Counts.summed(parts).columns()]
            n_buffered = 0
        parts.append(COUNTS.unpack(row["parcel"]))
        n_buffered += len(parts[-1][0])
    return row["shard"], Counts.summed(parts)


def _partial_divergences(
    batches: Iterable[pa.RecordBatch], tree: ContextTree
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        shard = Counts(*COUNTS.unpack(row["parcel"]))
        index = CountIndex(shard)
        parent_counts = index.count(
            index.codes(shard.tokens), tree.parents[shard.contexts]
        )
        log_ratios = shard.counts * np.log(shard.counts / parent_counts)
        followers = np.bincount(shard.contexts)
        seen = np.flatnonzero(followers)
        yield pa.record_batch(
            {
                "context": seen.astype(np.int32),
                "total": np.bincount(shard.contexts, shard.counts)[seen].astype(
                    np.int64
                ),
                "followers": followers[seen],
                "log_ratio": np.bincount(shard.contexts, log_ratios)[seen],
            }
        )


def _emit_shard_messages(
    tree: ContextTree,
    branching: GramSharding,
    wanted: np.ndarray,
    shards: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each slice's manifest and its n-gram payload for each shard.

    An n-gram's last entry packs its delta-encoded row index, with a training flag in the low bit.
    """
    for slice_id, batch in _enumerate_slices(batches):
        words = tokenize(batch["text"])
        is_training = batch["learns"].to_numpy(zero_copy_only=False)
        manifest = batch.select(["doc_id", "text_hash"]).append_column(
            "n_tokens", words.counts()
        )
        messages = [
            {"shard": shards[slice_id % len(shards)], "cover": manifest.to_pylist()}
        ]
        anchors = tree.longest(words.hashes)
        for shard, grams, rows in branching.grams(words, anchors, wanted, shards):
            row_tags = np.diff(rows, prepend=0) << 1 | is_training[rows]
            table = np.vstack([grams, row_tags.view(np.uint64)])
            messages.append({"shard": shard, "parcel": pack_table(table)})
        yield _to_message_batch([message | {"slice": slice_id} for message in messages])


def _lookup_pair_counts(
    tree: ContextTree, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up each (token, anchor) pair's counts under the anchor's suffixes and the root."""
    empty_index = CountIndex(Counts(*(np.empty(0, dtype) for dtype in COUNTS.types)))
    index_cache: dict[int, CountIndex] = {}
    for row in _iter_rows(batches):
        if row["slice"] is None:
            index_cache = {
                row["shard"]: CountIndex(Counts(*COUNTS.unpack(row["parcel"])))
            }
            continue
        index, (tokens, anchors) = index_cache.get(
            row["shard"], empty_index
        ), PAIRS.unpack(row["parcel"])
        codes = index.codes(tokens)
        counts = np.zeros((depth + 1, len(tokens)), np.uint64)
        counts[-1] = index.count_in_root(codes)
        for suffix_counts, suffixes in zip(counts, tree.suffixes(anchors, depth)):
            non_root = np.flatnonzero(suffixes != ROOT)
            suffix_counts[non_root] = index.count(codes[non_root], suffixes[non_root])
        yield _to_message_batch(
            [
                {
                    "shard": row["slice"],
                    "slice": row["shard"],
                    "parcel": pack_table(counts),
                }
            ]
        )


def _unpack_messages(
    mail: pa.Table, n_rows: int
) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the payloads' first ``n_rows`` stacked horizontally, and each sender's column range."""
    messages = zip(mail["slice"].to_pylist(), mail["parcel"].to_pylist())
    tables = {
        sender: unpack_table(payload, n_rows)
        for sender, payload in messages
        if payload is not None
    }
    senders = sorted(tables)
    bounds = pairwise(offsets([tables[sender].shape[1] for sender in senders]))
    stacked = np.hstack([np.zeros((n_rows, 0), np.uint64), *map(tables.get, senders)])
    return stacked, {sender: slice(*span) for sender, span in zip(senders, bounds)}


def _merge_partial_sums(mail: pa.Table) -> pa.Table:
    """Merge one slice's partial sums in shard order, so that rounding is deterministic."""
    manifest = mail["cover"].combine_chunks().flatten()
    sums = np.zeros((len(SUMMED), len(manifest)))
    for payload in mail.sort_by("shard")["parcel"].drop_null().to_pylist():
        rows, *terms = SUMS.unpack(payload)
        sums[:, rows] += terms
    slice_ids = pa.repeat(mail["slice"][0], len(manifest))
    columns = [slice_ids, *manifest.flatten(), sums[0].astype(np.int64), *sums[1:]]
    return pa.table(columns, ["slice", *COVER.names, *SUMMED])


def _enumerate_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each slice of this partition with an id that is unique across partitions."""
    partition_id = TaskContext.get().partitionId()
    return (
        (i << 32 | partition_id, batch)
        for i, batch in enumerate(slice_batches(batches))
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because payloads are large."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _to_message_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, MAIL_LAYOUT)
