"""Exact single-linkage clustering of geographic points without an all-pairs comparison.

Points are indexed in a 3D grid, which has no discontinuity at the antimeridian or the poles. A
cell's diagonal equals the linking distance, so all points in a cell are linked without comparison,
regardless of their number. Two nearby cells are linked if *any* pair of their points is within
that distance:

- they are linked if such a pair exists among a few sampled points (probes) from each;
- they are not if the probes covered all their points, or their bounding boxes are too far apart;
- otherwise both are subdivided into smaller boxes and the check is repeated on those.

The clusters are the connected components of the linked cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.components import connected_components
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import union_all
from tiffin.sources.scratch import Scratch, materialize

EARTH_RADIUS_METRES = 6_371_000

PROBES_PER_BOX = 32

# Subdivisions per axis at each refinement. A power of two, so boxes nest exactly.
_SPLIT = 4

# Squared linking distance. Coordinates are in cell widths, so this is a cell's squared diagonal.
_REACH_SQUARED = 3.0

# Nearby cells are joined on blocks of this many cells per axis, which bounds the join's fan-out.
_BLOCK = 4

# Boxes smaller than this are below the precision of the coordinates.
_FINEST_METRES = 1e-9

_AXES = ("x", "y", "z")


def cluster_points(points: DataFrame, id_column: str, metres: float) -> DataFrame:
    """Cluster points transitively connected by great-circle distances of at most `metres`.

    `points` must have a unique bigint id, `latitude` and `longitude`. Returns the id and `cluster`,
    which is the id of one of the cluster's points.
    """
    if metres <= 0:
        raise ValueError("The linking distance must be positive.")
    angle = min(metres / EARTH_RADIUS_METRES, math.pi)
    cell_metres = (
        2 * EARTH_RADIUS_METRES * math.sin(angle / 2) / math.sqrt(_REACH_SQUARED)
    )
    cartesian_df = _to_cartesian(points, id_column, cell_metres)

    cells = materialize(
        _summarise_boxes(cartesian_df.withColumn("box", _grid_position(0)))
    )
    with Scratch(points.sparkSession) as scratch:
        max_depth = math.ceil(math.log(cell_metres / _FINEST_METRES, _SPLIT))
        components = connected_components(
            _link_cells(cartesian_df, cells, max_depth, scratch)
        )

    clusters = cells.join(components, cells.id == components.vertex, "left").select(
        "box", F.coalesce("component", "id").alias("cluster")
    )
    point_cells = cartesian_df.select(
        F.col("id").alias(id_column), _grid_position(0).alias("box")
    )
    return skew_safe_join(point_cells, clusters, ["box"], spread_by=id_column).drop(
        "box"
    )


def _to_cartesian(points: DataFrame, id_column: str, cell_metres: float) -> DataFrame:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    radius = EARTH_RADIUS_METRES / cell_metres
    return points.select(
        F.col(id_column).alias("id"),
        (radius * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (radius * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (radius * F.sin(latitude)).alias("z"),
    )


def _grid_position(depth: int) -> Column:
    """Return a point's grid position after `depth` refinements; depth 0 gives its cell."""
    return F.struct(
        *(F.floor(F.col(axis) * _SPLIT**depth).alias(axis) for axis in _AXES)
    )


def _summarise_boxes(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each box's minimum id, bounds and probes, and whether the probes cover all points."""
    key_cols = ["box", *extra_cols]
    distinct_points = points.groupBy(*key_cols, *_AXES).agg(F.min("id").alias("id"))
    bounds = distinct_points.groupBy(*key_cols).agg(
        F.min("id").alias("id"),
        (F.count("*") <= PROBES_PER_BOX).alias("complete"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    # Spark applies this rank filter in every task before the shuffle.
    sample_window = Window.partitionBy("box").orderBy(F.xxhash64("id"))
    probes = (
        distinct_points.withColumn("rank", F.row_number().over(sample_window))
        .filter(F.col("rank") <= PROBES_PER_BOX)
        .groupBy("box")
        .agg(F.collect_list(F.struct(*_AXES)).alias("probes"))
    )
    return bounds.join(probes, "box")


def _link_cells(
    points: DataFrame, cells: DataFrame, max_depth: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`source`, `target`) between cells with points within the linking distance."""
    comparisons = scratch.materialize(
        _compare_box_pairs(_find_candidate_cell_pairs(cells))
    )
    edge_dfs = []
    for depth in range(1, max_depth + 2):
        edge_dfs.append(
            comparisons.filter("linked").select("source", "target").distinct()
        )
        unresolved = comparisons.filter("NOT linked").join(
            edge_dfs[-1], ["source", "target"], "left_anti"
        )
        if depth > max_depth or unresolved.isEmpty():
            break
        comparisons = scratch.materialize(
            _compare_box_pairs(_refine_box_pairs(unresolved, points, depth, scratch))
        )
    return union_all(edge_dfs)


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return unique cell pairs that could be linked. Each cell explodes to at most eight blocks."""
    search_radius = math.sqrt(_REACH_SQUARED) * 1.001
    exploded_cells = cells.select(F.struct("*").alias("a"))
    for axis in _AXES:
        first_block = F.floor((F.col(f"a.low.{axis}") - search_radius) / _BLOCK)
        last_block = F.floor((F.col(f"a.high.{axis}") + search_radius) / _BLOCK)
        exploded_cells = exploded_cells.withColumn(
            axis, F.explode(F.sequence(first_block, last_block))
        )
    cells_by_block = cells.select(
        F.struct("*").alias("b"),
        *(F.floor(F.col(f"box.{a}") / _BLOCK).alias(a) for a in _AXES),
    )
    return (
        exploded_cells.join(cells_by_block, list(_AXES))
        .filter("a.id < b.id")
        .selectExpr("a.id AS source", "b.id AS target", "a", "b")
    )


def _compare_box_pairs(pairs: DataFrame) -> DataFrame:
    """Compare boxes `a` and `b`, keeping the pairs that are `linked` or still unresolved."""
    squared_gap = " + ".join(
        f"pow(greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0), 2)"
        for axis in _AXES
    )
    squared_distance = " + ".join(f"pow(p.{axis} - q.{axis}, 2)" for axis in _AXES)
    is_linked = f"exists(a.probes, p -> exists(b.probes, q -> {squared_distance} <= {_REACH_SQUARED}D))"
    return (
        pairs.filter(f"{squared_gap} <= {_REACH_SQUARED}D")
        .selectExpr(
            "source",
            "target",
            "a.box AS source_box",
            "b.box AS target_box",
            "a.complete AND b.complete AS complete",
            f"explode(array({is_linked})) AS linked",
        )
        .filter("linked OR NOT complete")
    )


def _refine_box_pairs(
    unresolved: DataFrame, points: DataFrame, depth: int, scratch: Scratch
) -> DataFrame:
    """Expand each unresolved box pair into all pairs of its non-empty child boxes."""
    parents = unresolved.select(
        F.explode(F.array("source_box", "target_box")).alias("parent")
    )
    indexed_points = points.withColumns(
        {"parent": _grid_position(depth - 1), "box": _grid_position(depth)}
    )
    matched_points = skew_safe_join(
        indexed_points, parents.distinct(), ["parent"], "left_semi", spread_by="id"
    )
    children = scratch.materialize(_summarise_boxes(matched_points, "parent"))
    return (
        unresolved.join(
            children.selectExpr("parent AS source_box", "struct(*) AS a"), "source_box"
        )
        .join(
            children.selectExpr("parent AS target_box", "struct(*) AS b"), "target_box"
        )
        .select("source", "target", "a", "b")
    )
