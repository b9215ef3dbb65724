"""Connected-component labelling of grid cells that share an edge or a corner (8-connectivity).

Regions are first labelled within small tiles. Only cells on a tile's boundary can connect regions across tiles,
so only they are passed to the next, larger tile. A world map of kilometre cells takes three iterations regardless
of region length, and memory per task is bounded by the tile size, not by the data.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from milepost.operators.joins import null_safe_join
from milepost.sources.storage import checkpoint, checkpoint_with_metrics

_TILE_GROWTH_FACTOR = 16
# Applying these four offsets to every cell visits each pair of neighbours once.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_regions(cells: DataFrame, *, tile_side: int = 256) -> DataFrame:
    """Add `region_y` and `region_x`: the first cell, in row-major order, of each cell's region.

    `cells` must have one row per occupied cell, with integer coordinates `cell_y` and `cell_x`.
    """
    cells, bounds = checkpoint_with_metrics(
        cells,
        top=expr("zeroifnull(min(cell_y))"),
        left=expr("zeroifnull(min(cell_x))"),
        side=expr(
            "zeroifnull(greatest(max(cell_y) - min(cell_y), max(cell_x) - min(cell_x))) + 1"
        ),
    )
    top = bounds["top"]
    left = bounds["left"]
    grid_side = bounds["side"]
    labelled_df = cells.selectExpr(
        "*", f"bigint(cell_y - ({top})) AS y", f"bigint(cell_x - ({left})) AS x"
    )
    labelled_df = labelled_df.selectExpr("*", f"y * {grid_side} + x AS region")
    active_cells = labelled_df.select("y", "x", "region")
    while True:
        tiles = active_cells.selectExpr(
            "*", f"y DIV {tile_side} AS tile_y", f"x DIV {tile_side} AS tile_x"
        )
        merged_df = checkpoint(
            tiles.groupBy("tile_y", "tile_x").applyInArrow(
                _merge_tile, "y long, x long, region long, merged long"
            )
        )
        label_mapping = (
            merged_df.filter("merged != region").select("region", "merged").distinct()
        )
        labelled_df = null_safe_join(labelled_df, label_mapping, ["region"], "left")
        labelled_df = labelled_df.withColumn(
            "region", coalesce("merged", "region")
        ).drop("merged")
        if tile_side >= grid_side:
            break
        on_boundary = f"(y + 1) % {tile_side} <= 1 OR (x + 1) % {tile_side} <= 1"
        active_cells = merged_df.filter(on_boundary).selectExpr(
            "y", "x", "merged AS region"
        )
        tile_side *= _TILE_GROWTH_FACTOR
    return labelled_df.selectExpr(
        "*",
        f"int(region DIV {grid_side} + ({top})) AS region_y",
        f"int(region % {grid_side} + ({left})) AS region_x",
    ).drop("y", "x", "region")


def _merge_tile(tile: pa.Table) -> pa.Table:
    """Merge adjacent regions within one tile using union-find, keeping the smallest region ID."""
    regions = dict(
        zip(
            zip(tile["y"].to_pylist(), tile["x"].to_pylist()),
            tile["region"].to_pylist(),
        )
    )
    parent = {region: region for region in regions.values()}

    def find_root(region: int) -> int:
        while parent[region] != region:
            parent[region] = parent[parent[region]]
            region = parent[region]
        return region

    for (y, x), region in regions.items():
        for dy, dx in _NEIGHBOUR_OFFSETS:
            if (neighbour := regions.get((y + dy, x + dx))) is not None:
                min_root, max_root = sorted((find_root(region), find_root(neighbour)))
                parent[max_root] = min_root
    merged_labels = pa.array(
        [find_root(region) for region in regions.values()], pa.int64()
    )
    return tile.select(["y", "x", "region"]).append_column("merged", merged_labels)
