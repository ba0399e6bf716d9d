"""Near-duplicate detection by a multi-index Hamming join over b-bit MinHash signatures.

Documents with the same shingle set collapse into one graph node. Every pair of nodes within the
Hamming radius shares a bucket of the multi-index (see `minhash`). Such a candidate pair becomes an
edge if its full shingle sets meet the similarity threshold. A cluster of n similar pages has O(n^2)
candidate pairs, so pairs exist only inside tasks, which emit only edges that merge two components.

1. Nodes that are adjacent in a bucket and within the radius form neighbourhoods, which are split
   into blocks of bounded size.
2. Nodes are compared within each block, and with their nearest neighbour in another block. This
   connects a near-duplicate cluster of any size in linear work.
3. Buckets that still span several components and blocks are searched exhaustively, in bounded tiles
   of signatures. A node's text is then shuffled once to each block in which it has a candidate.

A pair is skipped only if it has been compared or is already connected, so no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, probes, texts
from tiffin.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tiffin.llm.minhash import MultiIndex, compute_shingle_sets
from tiffin.llm.probes import PROBE_SCHEMA
from tiffin.operators.components import connected_components
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import first_per_key
from tiffin.sources.scratch import Scratch, materialize

# Target number of signatures on each side of a Hamming join tile.
TILE_SIGNATURES = 2000

# Target number of shingles per block. Each node counts as at least _MIN_WEIGHT shingles.
BLOCK_SHINGLES = 1_000_000
_MIN_WEIGHT = 200

# Number of signature pairs a task compares per batch.
_PAIRS_AT_ONCE = 2**15

_SKETCH_SCHEMA = f"{KEY_SCHEMA}, doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
_EDGE_SCHEMA = "source bigint, target bigint"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, and ASCII letters are compared case-insensitively.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and a percentage is 1 to 100."
            )

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return compute_shingle_sets(pc.ascii_lower(column), self.shingle_words)

    def suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(arrays.search_sorted_keys(left, right)[1])
        return self.suffices(overlap, len(left) + len(right))


def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` is true if it equals
    `doc_id`. There are no false positives. A match is missed with probability `index.miss_chance`,
    which by default is 1e-5 at exactly 80% similarity and 1e-10 at 85%.

    Null or blank text has no shingles and no matches. Duplicate rows get the same result. Null ids
    sort last, so `component_id` is null only if every id in the component is null. Other columns
    are ignored, and an empty input gives an empty result.
    """
    grouped = _with_representatives(documents, similarity, index)
    component_id = F.when(~F.col("first.unnumbered"), F.col("first.key_id"))
    is_representative = F.col("doc_id").eqNullSafe(component_id)
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per component of `near_duplicate_groups`."""
    grouped = _with_representatives(documents, similarity, index)
    return corpus.deduplicate_by_keys(
        documents, grouped.filter(F.col("first") == _document_sort_key())
    )


def _document_sort_key() -> Column:
    """Return a struct that identifies a document and sorts by id, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("unnumbered"), *KEY_COLUMNS)


def _with_representatives(
    documents: DataFrame, similarity: JaccardSimilarity, index: MultiIndex
) -> DataFrame:
    """Return each document's key, `doc_id`, `n_shingles` and component representative (`first`)."""
    rows = corpus.select_keyed_text(documents)
    with corpus.working_space(documents.sparkSession) as scratch:
        sketches = scratch.materialize(_compute_sketches(rows, similarity, index))
        nodes = scratch.materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min(_document_sort_key()).alias("first"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_components(rows, nodes, similarity, index, scratch)

        connected_nodes = scratch.materialize(
            nodes.join(components, "node").select("digest", "component", "first")
        )
        representatives = connected_nodes.groupBy("component").agg(
            F.min("first").alias("first")
        )
        by_digest = skew_safe_join(
            connected_nodes.drop("first"), representatives, ["component"]
        ).select("digest", "first")
        by_digest = by_digest.union(nodes.select("digest", "first"))
        by_digest = by_digest.groupBy("digest").agg(F.min("first").alias("first"))

        doc_digests = sketches.drop("signature")
        non_blank_docs = skew_safe_join(
            doc_digests.filter("n_shingles > 0"), by_digest, ["digest"]
        )
        blank_docs = doc_digests.filter("n_shingles = 0").withColumn(
            "first", _document_sort_key()
        )
        return materialize(non_blank_docs.unionByName(blank_docs).drop("digest"))


def _find_components(
    rows: DataFrame,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    index: MultiIndex,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    members = scratch.materialize(_get_bucket_members(nodes, index))
    colliding_nodes = nodes.join(members.select("node").distinct(), "node")
    colliding_nodes = scratch.materialize(
        colliding_nodes.select("node", "n_shingles", "signature", "first.*")
    )
    neighbours = scratch.materialize(_close_neighbours(members, colliding_nodes, index))
    blocks = scratch.materialize(
        _assign_blocks(colliding_nodes, connected_components(neighbours))
    )
    candidates = corpus.join_on_key(
        rows, colliding_nodes.join(blocks, "node")
    ).dropDuplicates(KEY_COLUMNS)
    candidates = scratch.materialize(
        candidates.select("node", "block", "signature", "text")
    )

    singletons = candidates.withColumn("component", F.col("node"))
    edges = _verify_candidates(
        _find_initial_candidate_blocks(neighbours, blocks),
        singletons,
        similarity,
        index,
    )
    components = connected_components(edges).toDF("node", "component")

    labelled = candidates.join(components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    tiles = _tile_unresolved_pairs(
        members, scratch.materialize(labelled.drop("text")), scratch
    )
    candidate_blocks = _find_additional_candidate_blocks(tiles, index)
    additional_edges = scratch.materialize(
        _verify_candidates(candidate_blocks, labelled, similarity, index)
    )
    if additional_edges.isEmpty():
        return components
    return connected_components(additional_edges.union(components)).toDF(
        "node", "component"
    )


def _compute_sketches(
    rows: DataFrame, similarity: JaccardSimilarity, index: MultiIndex
) -> DataFrame:
    """Replace each text with the size, 128-bit digest and MinHash signature of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            shingles, offsets = similarity.sets(block["text"])
            sizes = np.diff(offsets)
            signatures = index.pack(index.symbols(shingles, np.unique(offsets)))
            signature_offsets = arrays.lengths_to_offsets(
                (sizes > 0) * signatures.shape[1]
            )
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    **{name: block[name] for name in (*KEY_COLUMNS, "doc_id")},
                    "n_shingles": sizes,
                    "digest": digests,
                    "signature": texts.as_lists(signatures.ravel(), signature_offsets),
                }
            )

    return rows.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _get_bucket_members(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return (`bucket`, `node`) rows for every index bucket with at least two nodes."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.table(batch).to_batches(max_chunksize=4096):
                keys = index.keys(index.unpack(block["signature"].flatten().to_numpy()))
                row_indices = np.repeat(np.arange(len(keys)), keys.shape[1])
                yield probes.build_occurrence_probes(
                    block.select(["node"]), row_indices, keys.ravel()
                )

    # Signatures fit in a few files but each explodes into many keys, so repartition first.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = nodes.select("node", "signature").repartition(
        num_partitions, "node"
    )
    bucket_probes = repartitioned.sortWithinPartitions("node").mapInArrow(
        generate_probes, f"node bigint, {PROBE_SCHEMA}"
    )
    return probes.find_duplicate_probes(bucket_probes).withColumnRenamed(
        "fingerprint", "bucket"
    )


def _close_neighbours(
    members: DataFrame, nodes: DataFrame, index: MultiIndex
) -> DataFrame:
    """Return pairs of nodes that are adjacent in a bucket and within the Hamming radius."""

    def pair_adjacent_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            target_indices = np.flatnonzero(
                ~arrays.mark_run_starts(batch["bucket"].to_numpy())
            )
            pairs = pa.table(
                {
                    "source": node_ids[target_indices - 1],
                    "target": node_ids[target_indices],
                }
            )
            yield from pairs.group_by(pairs.column_names, False).aggregate(
                []
            ).to_batches()

    # Range partitioning splits hot buckets. The exhaustive search recovers pairs lost at a split.
    sorted_members = members.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket", "node"
    )
    signatures = nodes.select("node", "signature")
    return (
        sorted_members.mapInArrow(pair_adjacent_nodes, _EDGE_SCHEMA)
        .distinct()
        .join(signatures.toDF("source", "one"), "source")
        .join(signatures.toDF("target", "other"), "target")
        .selectExpr(
            "source", "target", f"{index.distance_sql('one', 'other')} AS distance"
        )
        .filter(F.col("distance") <= index.radius)
    )


def _assign_blocks(nodes: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Assign each `node` a `block`: its neighbourhood, or a size-bounded part of it.

    A node without neighbours gets its own block and is flagged as `alone`.
    """
    weighted_nodes = nodes.join(
        neighbourhoods.toDF("node", "area"), "node", "left"
    ).select(
        "node",
        F.isnull("area").alias("alone"),
        F.coalesce("area", "node").alias("area"),
        F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight"),
    )
    block_counts = weighted_nodes.groupBy("area").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("parts")
    )
    block_id = F.xxhash64("area", F.pmod(F.xxhash64("node"), "parts"))
    return skew_safe_join(weighted_nodes, block_counts, ["area"]).select(
        "node", block_id.alias("block"), "alone"
    )


def _find_initial_candidate_blocks(
    neighbours: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return each `node`'s candidate blocks (`visited`): its own and its nearest neighbour's."""
    own_blocks = blocks.filter("NOT alone").select(
        "node", F.col("block").alias("visited")
    )
    cross_block_pairs = (
        neighbours.join(own_blocks.toDF("source", "source_block"), "source")
        .join(own_blocks.toDF("target", "target_block"), "target")
        .filter("source_block != target_block")
    )
    nearest_pairs = first_per_key(cross_block_pairs, ["source"], ["distance", "target"])
    neighbour_blocks = nearest_pairs.selectExpr(
        "stack(2, source, target_block, target, source_block)"
    ).distinct()
    return own_blocks.union(neighbour_blocks)


def _tile_unresolved_pairs(
    members: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Tile the nodes so that every unresolved pair in a bucket shares a `tile`.

    One node of the pair is on the tile's query side (`seeks`).

    A large block appears in hundreds of buckets, so each bucket's dominant (largest) block, `host`,
    is excluded from it. The remaining nodes are instead compared with that whole block once,
    regardless of how many buckets they share.
    """
    bucketed_nodes = members.join(nodes.drop("signature"), "node")
    unresolved_buckets = scratch.materialize(
        bucketed_nodes.groupBy("bucket", "block", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr(
                "min(block) != max(block) AND min(component) != max(component) AS unsettled"
            ),
            F.max(F.struct("count", "block", "component")).alias("host"),
            F.sum("count").alias("size"),
        )
        .filter("unsettled")
    )
    remaining_nodes = skew_safe_join(
        bucketed_nodes, unresolved_buckets, ["bucket"], spread_by="node", like=members
    )
    remaining_nodes = scratch.materialize(remaining_nodes.filter("block != host.block"))

    # Nodes already in the dominant block's component need not be compared with each other.
    bucket_entries = remaining_nodes.filter("size - host.count > 1").selectExpr(
        "bucket AS place",
        "node",
        "component != host.component AS seeks",
        "true AS is_sought",
    )
    block_queries = remaining_nodes.selectExpr(
        "host.block", "node", "true", "false"
    ).distinct()
    block_targets = nodes.selectExpr("block", "node", "false", "true")
    return _split_into_tiles(
        bucket_entries.union(block_queries).union(block_targets), scratch
    ).join(nodes, "node")


def _split_into_tiles(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Tile each `place`'s cross join of query nodes (`seeks`) and target nodes (`is_sought`)."""
    height, width = (
        F.ceil(F.count_if(side) / TILE_SIGNATURES) for side in ("seeks", "is_sought")
    )
    grids = entries.groupBy("place").agg(height.alias("height"), width.alias("width"))
    grids = scratch.materialize(grids.filter("height > 0"))
    tiles_sql = """concat(
        transform(if(is_sought, sequence(0, height - 1), array()), line -> struct(
            xxhash64(place, line, pmod(xxhash64(node), width)) AS tile, false AS seeks)),
        transform(if(seeks, sequence(0, width - 1), array()), line -> struct(
            xxhash64(place, pmod(xxhash64(node), height), line) AS tile, true AS seeks))
    )"""
    return skew_safe_join(entries, grids, ["place"]).selectExpr(
        "place", "node", f"inline({tiles_sql})"
    )


def _find_additional_candidate_blocks(
    tiled_nodes: DataFrame, index: MultiIndex
) -> DataFrame:
    """For each `node`, find the other blocks that contain an unconnected node within the radius."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in texts.rebatch_by_key(batches, "tile"):
            node_ids = tiles["node"].to_numpy()
            block_ids = tiles["block"].to_numpy()
            for left, right in _iter_candidate_pairs(tiles, index):
                candidates = {
                    "node": node_ids[np.r_[left, right]],
                    "visited": block_ids[np.r_[right, left]],
                }
                yield from pa.table(candidates).group_by(
                    [*candidates], False
                ).aggregate([]).to_batches()

    sorted_tiles = tiled_nodes.repartition("tile").sortWithinPartitions("tile", "seeks")
    return sorted_tiles.mapInArrow(
        search_tiles, "node bigint, visited bigint"
    ).distinct()


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, index: MultiIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of unresolved pairs within the Hamming radius.

    Query rows (`seeks`) must come last in each tile.
    """
    group_ids, block_ids, components = (
        tiles[c].to_numpy() for c in ("place", "block", "component")
    )
    signatures = tiles["signature"].flatten().to_numpy().reshape(tiles.num_rows, -1)
    is_query = texts.to_numpy_mask(tiles["seeks"])
    offsets = np.append(
        np.flatnonzero(arrays.mark_run_starts(tiles["tile"].to_numpy())), len(is_query)
    )
    query_rows = np.flatnonzero(is_query)
    query_tiles = arrays.offsets_to_parent_indices(offsets)[is_query]
    target_counts = arrays.totals(~is_query, offsets)[query_tiles]
    chunks = index.chunks_of(group_ids.view(np.uint64), signatures)
    in_dominant_block = group_ids == block_ids

    for start, end in arrays.iter_batch_slices(
        arrays.lengths_to_offsets(target_counts), _PAIRS_AT_ONCE
    ):
        left = np.repeat(query_rows[start:end], target_counts[start:end])
        right = arrays.concat_ranges(
            offsets[query_tiles[start:end]], target_counts[start:end]
        )
        is_unresolved = (components[left] != components[right]) & (
            block_ids[left] != block_ids[right]
        )
        left = left[is_unresolved]
        right = right[is_unresolved]
        differences = index.differences(signatures[left], signatures[right])
        matches = np.flatnonzero(index.is_close(differences))
        # A pair collides in many buckets. Emit it only from those of its first shared chunk.
        is_first_chunk = (
            index.first_shared_chunks(differences[matches]) == chunks[left[matches]]
        )
        matches = matches[is_first_chunk | in_dominant_block[right[matches]]]
        yield left[matches], right[matches]


def _verify_candidates(
    candidate_blocks: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    index: MultiIndex,
) -> DataFrame:
    """Verify the candidates of each block pair and return edges that span their components."""

    def verify_block_pair(members: pa.Table) -> pa.Table:
        edges = np.array(
            [*_iter_spanning_edges(members, similarity, index)], np.int64
        ).reshape(-1, 2)
        return pa.table(list(members["node"].to_numpy()[edges].T), ["source", "target"])

    block_pair_key = F.xxhash64(
        F.least("block", "visited"), F.greatest("block", "visited")
    )
    with_texts = candidate_blocks.join(candidates.hint("merge"), "node").withColumn(
        "meeting", block_pair_key
    )
    return with_texts.groupBy("meeting").applyInArrow(verify_block_pair, _EDGE_SCHEMA)


def _iter_spanning_edges(
    members: pa.Table, similarity: JaccardSimilarity, index: MultiIndex
) -> Iterator[tuple[int, int]]:
    """Yield edges by comparing the full shingle sets of unconnected rows within the radius."""
    shingle_sets = []
    for block in texts.blocks(members.to_batches()):
        hashes, offsets = similarity.sets(block["text"])
        shingle_sets += np.split(hashes, offsets[1:-1])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = (
        pc.list_flatten(members["signature"]).to_numpy().reshape(len(shingle_sets), -1)
    )
    labels = members["component"].to_numpy().copy()

    # Shingles unique to one row cannot add to an overlap. This bound prunes most templated pages.
    _, shingle_ids = texts.distinct(pa.array(np.concatenate(shingle_sets)))
    shared_counts = arrays.totals(
        (np.bincount(shingle_ids) > 1)[shingle_ids], arrays.lengths_to_offsets(sizes)
    )

    for left in range(len(shingle_sets) - 1):
        candidates = left + 1 + np.flatnonzero(labels[left + 1 :] != labels[left])
        max_overlap = np.minimum(shared_counts[left], shared_counts[candidates])
        candidates = candidates[
            similarity.suffices(max_overlap, sizes[left] + sizes[candidates])
        ]
        for right in candidates[
            index.is_close(index.differences(signatures[left], signatures[candidates]))
        ]:
            if labels[right] != labels[left] and similarity.links(
                shingle_sets[left], shingle_sets[right]
            ):
                labels[labels == labels[right]] = labels[left]
                yield left, right
