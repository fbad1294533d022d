"""Connected-component labelling of pixels on a grid.

Pixels are first labelled within square tiles. Components that touch across a tile boundary are then
merged in progressively larger blocks, until one block covers the grid. The number of passes does
not grow with patch size, and a task never holds more than one tile's pixels or one block's
cross-tile edges (seams).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.storage import stage

GRID_BITS = 22
TILE_BITS = 10
_BLOCK_BITS = (14, 18, GRID_BITS)

# A pixel is packed into one integer: x in the high bits, y in the low bits, both offset to be
# positive.
_ORIGIN_OFFSET = 1 << (GRID_BITS - 1)
_X_STRIDE = 1 << GRID_BITS
_FORWARD_NEIGHBOUR_OFFSETS = (1, _X_STRIDE - 1, _X_STRIDE, _X_STRIDE + 1)


def _pixel_x(pixel: Column) -> Column:
    return F.shiftright(pixel, GRID_BITS) - _ORIGIN_OFFSET


def _pixel_y(pixel: Column) -> Column:
    return pixel % _X_STRIDE - _ORIGIN_OFFSET


def _block(pixel: str, bits: int) -> Column:
    """Return the minimum corner of the ``2**bits`` by ``2**bits`` block containing the pixel."""
    return F.col(pixel).bitwiseAND(~(((1 << bits) - 1) * (_X_STRIDE + 1)))


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``(left, right)``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _tile_numbers(table: pa.Table) -> np.ndarray:
    area = table["area"].to_numpy()
    tile = table["tile"].to_numpy()
    return np.cumsum(np.r_[False, (area[1:] != area[:-1]) | (tile[1:] != tile[:-1])])


def _label_tile_components(table: pa.Table) -> list[pa.RecordBatch]:
    """Add ``piece``, the smallest pixel in each pixel's connected component within its tile."""
    if not len(table):
        return []
    pixel = table["pixel"].to_numpy()
    # Offset the tiles into separate, padded ranges so a single binary search covers all of them.
    positions = (
        pixel
        - table["tile"].to_numpy()
        + (_tile_numbers(table) << (GRID_BITS + TILE_BITS + 1))
    )
    neighbours = np.add.outer(_FORWARD_NEIGHBOUR_OFFSETS, positions)
    indices = np.searchsorted(positions, neighbours).clip(max=len(positions) - 1)
    is_adjacent = positions[indices] == neighbours
    roots = _connected_components(
        len(positions), np.nonzero(is_adjacent)[1], indices[is_adjacent]
    )
    return table.append_column("piece", pa.array(pixel[roots])).to_batches()


def _label_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label sorted pixels in batches, buffering the last tile as it may continue in the next."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_tile_start = int(np.argmax(_tile_numbers(table)))
        yield from _label_tile_components(table.slice(0, last_tile_start))
        buffered = table.slice(last_tile_start).to_batches()
    if buffered:
        yield from _label_tile_components(pa.Table.from_batches(buffered))


def _merge_block_components(seams: pa.Table) -> pa.Table:
    endpoints = np.stack([seams["left"].to_numpy(), seams["right"].to_numpy()])
    components = np.unique(endpoints)
    roots = _connected_components(
        len(components), *np.searchsorted(components, endpoints)
    )
    area = np.full(len(components), seams["area"][0].as_py())
    return pa.table({"area": area, "merged": components, "root": components[roots]})


def _cross_tile_edges(components_df: DataFrame) -> DataFrame:
    """Return the pairs of components that are adjacent across a tile boundary."""
    boundary_df = components_df.select(
        "area", "piece", F.explode("edge_pixels").alias("pixel")
    )
    neighbours = F.explode(
        F.array(*(F.col("pixel") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    left_df = (
        boundary_df.withColumn("neighbour", neighbours)
        .filter(_block("pixel", TILE_BITS) != _block("neighbour", TILE_BITS))
        .select("area", F.col("piece").alias("left"), F.col("neighbour").alias("pixel"))
    )
    right_df = boundary_df.withColumnRenamed("piece", "right")
    return left_df.join(right_df, ["area", "pixel"]).drop("pixel").distinct()


def _resolve_roots(df: DataFrame, column: str, merges_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        merges_df.withColumnRenamed("merged", column), ["area", column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")


def find_patches(df: DataFrame) -> DataFrame:
    """Return one row per 8-connected component of pixels, with its bounding box and date range.

    ``df`` has the schema ``(area bigint, x bigint, y bigint, day date)``, with coordinates below
    ``2**21`` in absolute value. Areas are processed independently, and duplicate pixels are allowed.
    """
    pixel = F.col("pixel")
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    pixels_df = (
        df.groupBy(
            "area",
            (
                (F.col("x") + _ORIGIN_OFFSET) * _X_STRIDE + F.col("y") + _ORIGIN_OFFSET
            ).alias("pixel"),
        )
        .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"))
        .withColumn("tile", _block("pixel", TILE_BITS))
        .repartition("area", "tile")
        .sortWithinPartitions("area", "tile", "pixel")
    )
    tile_size = 1 << TILE_BITS
    is_boundary = (F.pmod(_pixel_x(pixel) + 1, tile_size) < 2) | (
        F.pmod(_pixel_y(pixel) + 1, tile_size) < 2
    )
    components_df = stage(
        pixels_df.mapInArrow(_label_tiles, pixels_df.withColumn("piece", pixel).schema)
        .groupBy("area", "piece")
        .agg(
            F.count("*").alias("pixels"),
            F.max(_pixel_x(pixel)).alias("max_x"),
            F.min(_pixel_y(pixel)).alias("min_y"),
            F.max(_pixel_y(pixel)).alias("max_y"),
            *date_aggs,
            F.collect_list(F.when(is_boundary, pixel)).alias("edge_pixels"),
        )
    )

    edges_df = _cross_tile_edges(components_df)
    for bits in _BLOCK_BITS:
        edges_df = stage(edges_df)
        if edges_df.isEmpty():
            break
        in_same_block = _block("left", bits) == _block("right", bits)
        merges_df = stage(
            edges_df.filter(in_same_block)
            .withColumn("block", _block("left", bits))
            .groupBy("area", "block")
            .applyInArrow(
                _merge_block_components, "area bigint, merged bigint, root bigint"
            )
        )
        components_df = _resolve_roots(components_df, "piece", merges_df)
        edges_df = _resolve_roots(
            _resolve_roots(edges_df.filter(~in_same_block), "left", merges_df),
            "right",
            merges_df,
        ).distinct()

    anchor = F.col("piece")
    return components_df.groupBy(
        "area", _pixel_x(anchor).alias("anchor_x"), _pixel_y(anchor).alias("anchor_y")
    ).agg(
        F.sum("pixels").alias("pixels"),
        F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
        *date_aggs,
    )
