"""Connected components using graph contraction within and across partitions.

Each task first rewrites its edges as star graphs, which preserve connectivity with fewer edges.
While the remaining edges exceed the per-task limit, every node is merged into its lowest-hash
neighbour, and the edges are relabelled and repartitioned according to their count. Each iteration
removes a constant fraction of the nodes on average, so even long chains converge quickly.
See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin

ENDS = ("source", "target")
# Number of edges a task buffers in memory at a time.
LINKS_PER_TASK = 2**18


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each linked ``node`` with a ``component`` ID, an arbitrary node of its component.

    ``links`` is an undirected edge list with non-null ``source`` and ``target`` columns.
    """

    def to_star_edges(df: DataFrame) -> DataFrame:
        endpoints = df.select(*ENDS).filter("source != target")
        return endpoints.mapInArrow(
            partial(_emit_star_edges, limit=links_per_task),
            endpoints.schema.toNullable(),
        )

    edges = checkpoint(to_star_edges(links).filter("source != target"))
    parent_lookups = []
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        parent_lookups.append(_choose_parents(edges, seed=len(parent_lookups)))
        for endpoint in ENDS:
            edges = _replace_with_parent(edges, endpoint, parent_lookups[-1])
        contracted = (
            edges.filter("source != target")
            .distinct()
            .repartitionByRange(num_partitions, *ENDS)
        )
        edges = checkpoint(to_star_edges(contracted).filter("source != target"))

    # Propagate labels back through the iterations: each node inherits its parent's label.
    labels = checkpoint(to_star_edges(edges.coalesce(1)).toDF("node", "parent"))
    while parent_lookups:
        merged = parent_lookups.pop().rows.toDF("member", "label")
        labels = checkpoint(
            _replace_with_parent(merged, "label", LookupJoin(labels, ["node"])).toDF(
                *labels.columns
            )
        )
    return labels.withColumnRenamed("parent", "component")


def min_component_labels(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given a 2 x N array of ``edges``."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _emit_star_edges(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to its component's root, per chunk of about ``limit`` edges."""

    def build_star_batch(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            [batch[endpoint] for endpoint in ENDS for batch in chunk]
        ).dictionary_encode()
        nodes = encoded.dictionary
        edges = encoded.indices.to_numpy().reshape(2, -1)
        return pa.record_batch(
            [nodes, nodes.take(min_component_labels(edges, len(nodes)))], ENDS
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > limit:
            yield build_star_batch(buffer)
            buffer = []
    if buffer:
        yield build_star_batch(buffer)


def _choose_parents(edges: DataFrame, seed: int) -> LookupJoin:
    """Map each node to its parent: the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ENDS
    )
    candidates = edges.select(
        F.explode(F.array(*ENDS)).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    parents = candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))
    return LookupJoin(checkpoint(parents), ["node"])


def _replace_with_parent(
    pairs: DataFrame, column: str, parents: LookupJoin
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if any. ``pairs`` must have two columns."""
    (other_col,) = set(pairs.columns) - {column}
    joined = parents.join(
        pairs.withColumnRenamed(column, "node"), spread_by=other_col, how="left"
    )
    return joined.withColumn(column, F.coalesce("parent", "node")).select(pairs.columns)
