"""Exact nearest-neighbour search between two sets of locations, within a given radius.

Locations are indexed in a 3D Cartesian grid, and each search visits the cells that overlap its radius. Sparse
cells are scanned in full. Dense cells are subdivided, and subcells that cannot contain anything closer than a
known target are pruned. This avoids an all-pairs comparison even in dense areas.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct

from milepost.functions.geo import cartesian_position, great_circle_distance
from milepost.operators.columns import union_by_name
from milepost.operators.joins import null_safe_join
from milepost.schemas import COORDINATE_COLUMNS
from milepost.sources.storage import checkpoint, checkpoint_with_metrics

NEAREST_LOCATION_COLUMNS = ("nearest_latitude", "nearest_longitude")

_AXES = ("x", "y", "z")
_GRID_SPLIT_FACTOR = 4
# Five-decimal coordinates have a resolution of about a metre, so smaller cells would not separate more points.
_MIN_CELL_SIZE_M = 1.0
# Distances tie within a millimetre, so pruning must keep candidates that close to the best one.
_TIE_TOLERANCE_M = 0.002


def find_nearest_locations(
    origins: DataFrame, targets: DataFrame, radius_m: float, *, crowd: int = 32
) -> DataFrame:
    """Return one row per distinct origin with its `NEAREST_LOCATION_COLUMNS` and `distance_m`.

    These are null if no target is within `radius_m`. Both inputs must have in-range `latitude` and `longitude`.
    Distances are compared to the millimetre; ties go to the smaller latitude, then longitude. Grid cells with
    more than `crowd` targets are subdivided.
    """
    cell_size = 5.0 * radius_m
    queries = _candidate_grid_cells(
        _with_cartesian_position(origins), radius_m, cell_size
    )
    targets = checkpoint(
        _with_cartesian_position(targets).withColumn("cube", _grid_cell_id(cell_size))
    )
    candidates = []
    while cell_size > _MIN_CELL_SIZE_M:
        dense_cells, metrics = checkpoint_with_metrics(
            targets.groupBy("cube").count().filter(f"count > {crowd}").select("cube"),
            cubes=count("*"),
        )
        if not metrics["cubes"]:
            break
        candidates.append(
            _join_candidates(
                queries, targets.join(dense_cells, "cube", "left_anti"), radius_m
            )
        )
        cell_size /= _GRID_SPLIT_FACTOR
        dense_targets = targets.join(dense_cells, "cube", "left_semi").withColumns(
            {"parent": col("cube"), "cube": _grid_cell_id(cell_size)}
        )
        targets = checkpoint(dense_targets)
        queries = checkpoint(_refine_grid_cells(queries, targets))
    candidates.append(_join_candidates(queries, targets, radius_m))
    nearest_df = (
        union_by_name(candidates)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("candidate").alias("best"))
    )
    return nearest_df.select(*COORDINATE_COLUMNS, "best.*").drop("millimetres")


def _with_cartesian_position(locations: DataFrame) -> DataFrame:
    return (
        locations.select(*COORDINATE_COLUMNS)
        .distinct()
        .withColumns(cartesian_position(COORDINATE_COLUMNS))
    )


def _grid_cell_id(cell_size: float) -> Column:
    # Cells whose hashes collide are searched together, which costs time but does not affect the result.
    return expr(
        f"xxhash64({', '.join(f'floor({axis} / {cell_size}D)' for axis in _AXES)})"
    )


def _candidate_grid_cells(
    origins: DataFrame, radius_m: float, cell_size: float
) -> DataFrame:
    """Pair each origin with the cells in its radius, at most eight. A chord never exceeds its arc, so none is missed."""
    queries = origins.withColumn("bound", lit(radius_m + _TIE_TOLERANCE_M))
    for axis in _AXES:
        cell_indices = f"sequence(floor(({axis} - bound) / {cell_size}D), floor(({axis} + bound) / {cell_size}D))"
        queries = queries.selectExpr("*", f"explode({cell_indices}) AS cube_{axis}")
    return queries.selectExpr(
        *COORDINATE_COLUMNS, *_AXES, "bound", "xxhash64(cube_x, cube_y, cube_z) AS cube"
    )


def _refine_grid_cells(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Expand queries to subcells, pruning those whose targets' bounding box is further away than a known target."""
    bounding_boxes = targets.groupBy("parent", "cube").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        F.min(struct(*_AXES)).alias("member"),
    )
    box_distance_sq = " + ".join(
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in _AXES
    )
    member_distance_sq = " + ".join(f"pow(member.{axis} - {axis}, 2)" for axis in _AXES)
    upper_bound = F.min(expr(f"sqrt({member_distance_sq}) + {_TIE_TOLERANCE_M}D")).over(
        Window.partitionBy(*COORDINATE_COLUMNS)
    )
    return (
        null_safe_join(
            queries.withColumnRenamed("cube", "parent"),
            bounding_boxes,
            ["parent"],
            "inner",
        )
        .withColumn("bound", least("bound", upper_bound))
        .filter(f"sqrt({box_distance_sq}) <= bound")
        .select(*COORDINATE_COLUMNS, *_AXES, "bound", "cube")
    )


def _join_candidates(
    queries: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Join each query to the targets in its cell. `candidate` sorts nearest first and is null unless in range."""
    pairs = null_safe_join(
        queries,
        targets.select("cube", *COORDINATE_COLUMNS).toDF(
            "cube", *NEAREST_LOCATION_COLUMNS
        ),
        ["cube"],
        "left",
    )
    candidate = f"struct(floor(distance_m * 1000 + 0.5) AS millimetres, {', '.join(NEAREST_LOCATION_COLUMNS)}, distance_m)"
    return pairs.withColumn(
        "distance_m",
        great_circle_distance(COORDINATE_COLUMNS, NEAREST_LOCATION_COLUMNS),
    ).selectExpr(
        *COORDINATE_COLUMNS,
        f"IF(distance_m <= {radius_m}, {candidate}, NULL) AS candidate",
    )
