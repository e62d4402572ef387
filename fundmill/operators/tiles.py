"""Distribute pairwise series comparisons across the cluster without materialising a row per pair.

Each series is packed into one row and hashed to a block of bounded size. Two blocks form a tile, and one
task compares a tile's series as matrices. A series is thus shuffled once per block, not once per partner,
and a task emits only its matches. Skew is handled by giving larger groups more blocks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.operators.patches import PairBatch
from fundmill.tasks import Batches, arrow_schema
from fundmill.workspace import checkpoint, stage

MIN_BLOCK_SERIES = 64
MAX_BLOCK_SERIES = 4_096
MAX_BLOCK_POINTS = 4_000_000
PATCH_SERIES = 384


def pack_series(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate points (one finite `value` per `key` and `dt`) into one row per key, with `days` and `values` arrays.

    A series has at most one point per date, so row size is bounded by the calendar length.
    """
    point = F.struct(F.unix_date("dt").alias("day"), "value")
    packed = points.groupBy(*by, "key").agg(F.collect_list(point).alias("points"))
    return packed.selectExpr(*by, "key", "points.day AS days", "points.value AS values")


class SeriesSet:
    """Packed series within a task, convertible to a dense matrix over any list of days."""

    def __init__(self, packed: pa.Table | pa.RecordBatch):
        self._count = packed.num_rows
        self._owners = np.asarray(pc.list_parent_indices(packed["days"]))
        self._values = np.asarray(pc.list_flatten(packed["values"]))
        all_days = pc.list_flatten(packed["days"])
        days = pc.unique(all_days).sort()
        self.days = np.asarray(days)
        self._day_numbers = np.asarray(pc.index_in(all_days, days))

    def matrix(self, days: np.ndarray, fill: float = np.nan) -> np.ndarray:
        """Return a matrix with one row per series and one column per sorted day, using `fill` for missing values."""
        columns = np.where(
            np.isin(self.days, days), np.searchsorted(days, self.days), len(days)
        )
        matrix = np.full((self._count, len(days) + 1), fill)
        matrix[self._owners, columns[self._day_numbers]] = self._values
        return matrix[:, :-1]


def build_pair_batch(
    left: np.ndarray, right: np.ndarray, a: SeriesSet, b: SeriesSet
) -> PairBatch | None:
    """Align two sets of series on their shared days. Return None if there are too few days to compute a return."""
    days = np.intersect1d(a.days, b.days, assume_unique=True)
    return (
        PairBatch(left, right, days, a.matrix(days), b.matrix(days))
        if len(days) > 1
        else None
    )


def iter_dense_batches(
    batches: Batches, days: np.ndarray, fill: float = np.nan
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a task's packed series in chunks of up to `PATCH_SERIES`, each with its dense matrix over `days`."""
    for batch in batches:
        for start in range(0, batch.num_rows, PATCH_SERIES):
            chunk = batch.slice(start, PATCH_SERIES)
            yield chunk, SeriesSet(chunk).matrix(days, fill)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


class Tile:
    """The series compared by one task, indexed in key order so that comparing indices is equivalent to comparing keys.

    `series` holds every column except the closes, which stay in their input batches to avoid a full copy.
    """

    def __init__(self, packed: pa.Table):
        close_columns = [
            name for name in ("days", "values") if name in packed.schema.names
        ]
        self._arrival = np.asarray(pc.sort_indices(packed["key"]), np.int64)
        self._closes = packed.select(close_columns).to_batches()
        self.series = (
            packed.drop_columns(close_columns).take(self._arrival).combine_chunks()
        )

    def _closes_of(self, indices: np.ndarray) -> SeriesSet:
        # Take rows per batch, because `take` on a multi-batch table would first concatenate all of its batches.
        rows, inverse = np.unique(self._arrival[indices], return_inverse=True)
        offsets = np.cumsum([0, *map(len, self._closes[:-1])])
        splits = zip(
            self._closes, np.split(rows, np.searchsorted(rows, offsets[1:])), offsets
        )
        return SeriesSet(
            pa.concat_batches(
                [batch.take(idx - offset) for batch, idx, offset in splits]
            ).take(inverse)
        )

    def take(self, column: str, indices: np.ndarray) -> pa.Array:
        return self.series[column].take(indices).combine_chunks()

    def matrix(self, column: str) -> np.ndarray:
        """Convert a column of equal-length lists to a matrix with one row per series."""
        return np.asarray(pc.list_flatten(self.series[column])).reshape(
            self.series.num_rows, -1
        )

    def _strips(self, side: str) -> list[np.ndarray]:
        indices = np.flatnonzero(pc.equal(self.series["side"], side))
        return (
            np.array_split(indices, math.ceil(len(indices) / PATCH_SERIES))
            if len(indices)
            else []
        )

    def strip_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of index chunks that cover each series pair in the tile once. A chunk may pair with itself."""
        yield from combinations_with_replacement(self._strips("both"), 2)
        yield from product(self._strips("left"), self._strips("right"))

    def patches(self) -> Iterator[PairBatch]:
        """Yield the `strip_pairs` as pair batches aligned on the days that both sides share."""
        for left, right in self.strip_pairs():
            if pair_batch := build_pair_batch(
                left, right, self._closes_of(left), self._closes_of(right)
            ):
                yield pair_batch


# Yields result columns by name; NaN values are converted to null.
TileVisitor = Callable[[Tile], Iterator[Mapping[str, np.ndarray | pa.Array]]]


def _choose_block_size(
    pairs: float, series: int, num_points: int, num_cores: int
) -> int:
    """Choose the largest block size that fits in memory and gives every core a tile, to minimise shuffling."""
    size_for_cores = max(math.ceil(math.sqrt(pairs / num_cores)), MIN_BLOCK_SERIES)
    return max(
        min(
            size_for_cores,
            MAX_BLOCK_SERIES,
            MAX_BLOCK_POINTS * series // max(num_points, 1),
        ),
        1,
    )


def _estimate_task_count(
    pairs: float, num_points: int, block_size: int, num_cores: int
) -> int:
    return max(
        math.ceil(pairs / block_size**2),
        math.ceil(num_points / MAX_BLOCK_POINTS),
        num_cores,
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("key"), num_blocks)


def _visit(
    tiled: DataFrame, by: Sequence[str], tasks: int, visitor: TileVisitor, schema: str
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def process_tile(batches: Batches) -> Batches:
        with np.errstate(all="ignore"):
            for result in visitor(Tile(pa.Table.from_batches(batches))):
                columns = [
                    pa.array(result[field.name], field.type, from_pandas=True)
                    for field in output_schema
                ]
                if len(columns[0]):
                    yield pa.record_batch(columns, schema=output_schema)

    # Tiles are small but compute-heavy, so they are assigned to partitions explicitly and never coalesced.
    group_offset = F.hash(*by).cast("bigint") if by else 0
    assigned = tiled.withColumn(
        "task", F.pmod(F.col("tile") + group_offset, tasks).cast("int")
    )
    return (
        assigned.repartitionById(tasks, "task")
        .groupBy("task", *by, "tile")
        .applyInArrow(process_tile, schema)
    )


def _estimate_group_sizing(
    groups: DataFrame, block_size: int | None
) -> tuple[int, int, int]:
    """Return the block size, total member count and task count, given per-group `members` and `points` counts."""
    num_cores = groups.sparkSession.sparkContext.defaultParallelism
    totals = groups.selectExpr(
        "sum(pow(members, 2) / 2)", "sum(members)", "sum(points)"
    ).first()
    num_pairs, num_members, num_points = (total or 0 for total in totals)
    size = block_size or _choose_block_size(
        num_pairs, num_members, num_points, num_cores
    )
    return (
        size,
        num_members,
        _estimate_task_count(num_pairs, num_points, size, num_cores),
    )


def plan_blocks(
    groups: DataFrame, block_size: int | None = None
) -> tuple[DataFrame, int]:
    """Return the groups of two or more members, with `blocks` replacing `members` and `points`, and the task count."""
    size, _, tasks = _estimate_group_sizing(groups, block_size)
    blocks_expr = f"ceil(members / {size}) AS blocks"
    return (
        groups.where("members > 1").selectExpr(
            "* EXCEPT (members, points)", blocks_expr
        ),
        tasks,
    )


def compare_within(
    series: DataFrame,
    visitor: TileVisitor,
    schema: str,
    by: Sequence[str] = (),
    block_size: int | None = None,
) -> DataFrame:
    """Apply `visitor` to all pairs of packed series in the same `by` group. Each pair appears in exactly one tile."""
    series = checkpoint(series)
    groups = series.groupBy(*by).agg(
        F.count("*").alias("members"), F.sum(F.size("values")).alias("points")
    )
    if by:
        # Staging computes the group counts once and lets Spark broadcast them if small, avoiding a series shuffle.
        block_plan, tasks = plan_blocks(stage(groups), block_size)
        return compare_blocks(
            series.join(block_plan, list(by)), visitor, schema, by, tasks
        )
    size, num_members, _ = _estimate_group_sizing(groups, block_size)
    blocks = max(math.ceil(num_members / size), 1)
    return compare_blocks(
        series.withColumn("blocks", F.lit(blocks)),
        visitor,
        schema,
        by,
        blocks * (blocks + 1) // 2,
    )


def compare_blocks(
    series: DataFrame, visitor: TileVisitor, schema: str, by: Sequence[str], tasks: int
) -> DataFrame:
    """Like `compare_within`, for series that already have their group's `blocks` count. Requires only one shuffle."""
    # Diagonal tiles (a block with itself) are half the work, so they are numbered last to balance load across cores.
    tiled = (
        series.withColumn("block", _block_id(F.col("blocks")))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn("row", F.expr("IF(block = other, blocks, greatest(block, other))"))
        .selectExpr(
            "* EXCEPT (blocks, block, other, row)",
            "row * (row - 1) DIV 2 + least(block, other) AS tile",
            "CASE WHEN block < other THEN 'left' WHEN block > other THEN 'right' ELSE 'both' END AS side",
        )
    )
    return _visit(tiled, by, tasks, visitor, schema)


def compare_between(
    left: DataFrame,
    right: DataFrame,
    visitor: TileVisitor,
    schema: str,
    block_size: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply `visitor` to all pairs of one `left` and one `right` packed series in the same `by` group.

    Both sides must have the same key type.
    """
    series = checkpoint(
        left.withColumn("side", F.lit("left")).unionByName(
            right.withColumn("side", F.lit("right"))
        )
    )
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    counts = (
        "count_if(side = 'left') AS lefts",
        "count_if(side = 'right') AS rights",
        "sum(size(values)) AS points",
    )
    groups = (
        series.groupBy(*by).agg(*map(F.expr, counts)).where("lefts > 0 AND rights > 0")
    )
    totals = groups.selectExpr(
        "sum(lefts * rights)", "sum(lefts)", "sum(rights)", "sum(points)"
    ).first()
    num_pairs, num_left, num_right, num_points = (total or 0 for total in totals)
    size = block_size or _choose_block_size(
        num_pairs, num_left + num_right, num_points, num_cores
    )

    if by:
        grids = groups.selectExpr(
            *by, f"ceil(lefts / {size}) AS height", f"ceil(rights / {size}) AS width"
        )
        series = series.join(grids, list(by))
        tasks = _estimate_task_count(num_pairs, num_points, size, num_cores)
    else:
        rows, columns = (
            max(math.ceil(count / size), 1) for count in (num_left, num_right)
        )
        series = series.withColumns({"height": F.lit(rows), "width": F.lit(columns)})
        tasks = rows * columns

    height, width = F.col("height"), F.col("width")
    row_tiles = F.sequence(
        _block_id(height) * width, (_block_id(height) + 1) * width - 1
    )
    column_tiles = F.sequence(_block_id(width), height * width - 1, width)
    tiles = F.when(F.col("side") == "left", row_tiles).otherwise(column_tiles)
    input_df = series if num_pairs else series.limit(0)
    return _visit(
        input_df.withColumn("tile", F.explode(tiles)).drop("height", "width"),
        by,
        tasks,
        visitor,
        schema,
    )
