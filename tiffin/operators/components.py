"""Connected components by iterative graph contraction.

Each iteration merges every vertex into its neighbour with the smallest hash. This shrinks any
graph by a constant factor on average, so even a long chain needs only O(log n) iterations
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task first
contracts its own edges locally, which avoids most iterations. Once the remaining edges fit in one
chunk, a final local contraction completes the computation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import skew_safe_join
from tiffin.sources.scratch import Scratch, materialize

# The number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 2_000_000

_ENDS = ("source", "target")
_EDGE_SCHEMA = "source bigint, target bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of undirected edges (`source`, `target`), both non-null bigints.

    Returns (`vertex`, `component`), where the component is the id of one of its vertices. Vertices
    with only self-loops are excluded.
    """
    with Scratch(edges.sparkSession) as scratch:
        mappings = []
        while True:
            seed = len(mappings)
            # Rebalancing co-locates each vertex's edges but splits those of high-degree vertices.
            rebalanced_edges = edges.filter("source != target").hint(
                "rebalance", "source"
            )
            star_edges = scratch.materialize(_contract_locally(rebalanced_edges, seed))
            if star_edges.count() <= EDGES_PER_CHUNK:
                break
            mappings.append(
                scratch.materialize(_choose_representatives(star_edges, seed))
            )
            edges = _relabel(star_edges, mappings[-1], "source", "target")

        final_edges = scratch.materialize(
            _contract_locally(star_edges.coalesce(1), seed, with_centres=True)
        )
        labels = final_edges.toDF("vertex", "component")

        # Later mappings are smaller, so compose them in reverse, joining each only once.
        while mappings:
            labels = _relabel(mappings.pop(), labels, "component")
        return materialize(labels)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the one with the smallest hash among itself and its neighbours."""
    candidates = (
        f"struct(xxhash64({column}, {seed}) AS hash, {column} AS id)"
        for column in _ENDS
    )
    return (
        edges.select(
            F.least(*map(F.expr, candidates)).alias("leader"),
            F.explode(F.array(*_ENDS)),
        )
        .groupBy(F.col("col").alias("vertex"))
        .agg(F.min_by("leader.id", "leader.hash").alias("component"))
    )


def _relabel(rows: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace vertex ids in `columns` with their labels, leaving unlabelled ids unchanged."""
    result = rows
    for column in columns:
        labelled = skew_safe_join(
            result, labels.toDF(column, "_label"), [column], "left", like=rows
        )
        result = labelled.withColumn(column, F.coalesce("_label", column)).select(
            *rows.columns
        )
    return result


def _contract_locally(
    edges: DataFrame, seed: int, with_centres: bool = False
) -> DataFrame:
    """Contract each chunk's components into star graphs, preserving connectivity.

    The edge count never grows, except that `with_centres` adds a self-loop at each star's centre.
    """
    chunk_size = EDGES_PER_CHUNK

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        source, target, *hashes = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        ids, first_index, inverse = np.unique(
            np.r_[source, target], return_index=True, return_inverse=True
        )

        # Index vertices in hash order so each star's centre is also its future representative.
        hash_order = np.argsort(np.concatenate(hashes)[first_index])
        ids = ids[hash_order]
        left, right = np.argsort(hash_order)[inverse].reshape(2, -1)

        root = np.arange(len(ids))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]

        output_mask = (ids != ids[root]) | with_centres
        return pa.record_batch(
            {"source": ids[output_mask], "target": ids[root[output_mask]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= chunk_size:
                yield contract_chunk(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield contract_chunk(chunk)

    hashed_edges = edges.select(
        *_ENDS, *(F.xxhash64(column, F.lit(seed)) for column in _ENDS)
    )
    return hashed_edges.mapInArrow(contract_partition, _EDGE_SCHEMA)
