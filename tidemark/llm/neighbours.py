"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Vectors are partitioned into shards of bounded size by a hash of id and content, so large groups of
identical vectors cause no skew. Queries are split into blocks of bounded size. For each block,
every shard's task sorts its projections and emits its top candidates per query, which Spark merges.
One block is searched at a time, so disk usage is about twice the size of the vectors regardless of
the number of queries. Runtime grows with queries times vectors, which is unavoidable for vectors
without any structure.

Shards are searched in waves of increasing size. Each query's k-th best score so far becomes its
threshold for the next wave, whose tasks start at that radius and emit only the candidates that meet
it. The number of rows to merge is therefore logarithmic in the number of shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.distributed.checkpoints import checkpoint
from tidemark.llm.collisions import SHELL_VECTORS, LshParameters, TopKSearch
from tidemark.llm.shuffles import checkpoint_and_release
from tidemark.llm.vectors import as_matrix, embedding, vec_id
from tidemark.session import get_max_shuffle_partitions
from tidemark.sources.tables import create_empty_df

CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "lot": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
# Each wave multiplies the total number of shards searched by this factor.
WAVE_GROWTH = 8
# Approximate shard size when tasks would otherwise be idle. A shard's first shell costs the most,
# as it has to find the radius, so the overhead of smaller shards would outweigh the parallelism.
SMALL_SHARD_VECTORS = 16 * SHELL_VECTORS


@dataclass(frozen=True)
class IndexConfig:
    """Settings for hashing and sharding vectors.

    Each true neighbour is found with probability at least ``recall``, regardless of the data; 1
    makes the search exact. More ``projections`` mean fewer vectors to verify. A shard and a block
    of queries each hold about ``shard_rows`` vectors at most.
    """

    recall: float = 0.98
    projections: int = 256
    shard_rows: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1 or self.shard_rows < 1:
            raise ValueError(
                "recall must be above 0 and at most 1, and shard_rows positive"
            )
        if self.projections < 1 or self.projections.bit_count() != 1:
            raise ValueError("projections must be a power of two")


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    indexing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return the top ``k`` inner products found per query, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are computed in
    double precision on the original vectors. Ranks start at 1, ties go to the smaller ``vec_id``,
    and a query with fewer than ``k`` candidates returns all of them.

    A row is dropped if its id is null, or if its vector is null or empty, has a null component or
    has a squared norm that is zero or not finite as a double. A query's candidates are the vectors
    with the same dimension and a different id. Rows are deduplicated on id and vector; rows that
    share only an id are all kept, and as queries each get their own ranking. If either input is
    empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = checkpoint(_valid_embeddings(embeddings))
    valid_queries = checkpoint(_valid_embeddings(queries))
    n_rows = vectors.count()
    max_partitions = get_max_shuffle_partitions(embeddings.sparkSession)
    n_shards = math.ceil(
        max(
            n_rows / indexing.shard_rows,
            min(max_partitions, n_rows / SMALL_SHARD_VECTORS),
            1,
        )
    )
    n_blocks = max(math.ceil(valid_queries.count() / indexing.shard_rows), 1)
    shard = F.pmod("lot", F.lit(n_shards)).cast("int")

    def search_block(block: int) -> DataFrame:
        block_queries = valid_queries.where(F.pmod("lot", F.lit(n_blocks)) == block)
        top_k = create_empty_df(
            block_queries.sparkSession,
            f"{from_arrow_schema(CANDIDATE_SCHEMA).toDDL()}, rank int",
        )
        for wave in _shard_waves(n_shards, first=max_partitions):
            wave_vectors = vectors.where(shard.between(wave[0], wave[-1]))
            sharded = wave_vectors.withColumn("shard", shard - wave.start)
            top_k = checkpoint_and_release(
                _update_top_k(top_k, block_queries, sharded, len(wave), k, indexing)
            )
        return top_k.select("query_id", "rank", "vec_id", "score")

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``; 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = approximate.select(*join_keys, F.lit(1).alias("hit")).distinct()
    recall = F.avg(F.coalesce("hit", F.lit(0)))
    return (
        exact.join(hits, join_keys, "left")
        .agg(F.coalesce(recall, F.lit(1.0)))
        .first()[0]
    )


def _shard_waves(shards: int, first: int) -> Iterator[range]:
    start, stop = 0, first
    while start < shards:
        yield range(start, min(stop, shards))
        start, stop = stop, stop * WAVE_GROWTH


def _update_top_k(
    top_k: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    shards: int,
    k: int,
    indexing: IndexConfig,
) -> DataFrame:
    """Search more shards for a block of queries and merge the results into the ranked ``top_k``."""
    thresholds = top_k.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "lot", "score AS bar"
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    replicated_queries = queries.join(thresholds, ["vec_id", "lot"], "left").withColumn(
        "shard", shard_ids
    )
    # Shards are small but compute-heavy, so their partitions must not be coalesced.
    vectors_df, queries_df = (
        df.repartitionById(shards, "shard") for df in (vectors, replicated_queries)
    )
    cogrouped = vectors_df.groupBy("shard").cogroup(queries_df.groupBy("shard"))
    candidates = cogrouped.applyInArrow(
        partial(_search_shard, k=k, indexing=indexing),
        from_arrow_schema(CANDIDATE_SCHEMA),
    )
    rank_window = Window.partitionBy("query_id", "lot").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = candidates.union(top_k.drop("rank")).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("rank") <= k)


def _valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate, and add ``lot``, a hash of the id and vector."""
    squared_norm = F.aggregate(embedding(), F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        # The alias lets Spark disambiguate queries and vectors when both come from the same table.
        embeddings.select(vec_id(), F.col("embedding").alias("embedding"))
        .where(
            F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
        )
        .distinct()
        .withColumn("lot", F.xxhash64("vec_id", embedding()))
    )


def _search_shard(
    vectors: pa.Table, queries: pa.Table, *, k: int, indexing: IndexConfig
) -> pa.Table:
    results = [CANDIDATE_SCHEMA.empty_table()]
    for dim in pc.list_value_length(queries["embedding"]).unique().to_pylist():
        lsh_params = LshParameters.drawn(
            dim, indexing.projections, indexing.recall, indexing.seed
        )
        # Row order determines the shells, so sort to keep task retries deterministic.
        matches_dim = pc.list_value_length(pc.field("embedding")) == dim
        dim_vectors = vectors.filter(matches_dim).sort_by("lot")
        dim_queries = queries.filter(matches_dim)
        query_ids = dim_queries["vec_id"].to_numpy()
        query_hashes = dim_queries["lot"].to_numpy()
        thresholds = dim_queries["bar"].fill_null(-math.inf).to_numpy()
        search = TopKSearch(
            query_ids,
            as_matrix(dim_queries["embedding"], dim),
            k,
            lsh_params,
            thresholds,
        )
        search.visit(
            dim_vectors["vec_id"].to_numpy(), as_matrix(dim_vectors["embedding"], dim)
        )
        filled = np.isfinite(search.scores)
        rows, _ = filled.nonzero()
        columns = [
            query_ids[rows],
            query_hashes[rows],
            search.ids[filled],
            search.scores[filled],
        ]
        results.append(pa.table(columns, CANDIDATE_SCHEMA))
    return pa.concat_tables(results)
