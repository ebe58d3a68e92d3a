"""Exact k-nearest-neighbour search without a full cross join of queries and points."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.ordering import assign_row_numbers
from rentscope.operators.versions import top_per_key
from rentscope.runtime import materialize, shuffle_partitions

FAN_OUT = 16

# The search starts at the finest tree level with at most this many bounding boxes.
TOP_BOXES = 64

# Tree levels with at most this many coordinate values are broadcast; larger ones are shuffled.
BROADCAST_COORDINATES = 500_000

_Z_ORDER_BITS = 24
_Z_ORDER_AXES = 3


def _z_order_key(coord_cols: Sequence[str]) -> Column:
    """Build a Z-order sort key. The key affects search performance but never the results.

    Z-ordering preserves locality only in low dimensions, so the coordinates are split into a few
    chunks and averaged. The grid is logarithmic so that outliers do not compress the remaining
    points into a single cell.
    """
    grid_offset = 1 << (_Z_ORDER_BITS - 1)
    cells_per_unit = 1 << (_Z_ORDER_BITS - 6)
    chunk_size = math.ceil(len(coord_cols) / _Z_ORDER_AXES)
    chunks = [
        coord_cols[start : start + chunk_size]
        for start in range(0, len(coord_cols), chunk_size)
    ]
    mean_exprs = (f"(`{'` + `'.join(chunk)}`) / {len(chunk)}" for chunk in chunks)
    cells_sql = ", ".join(
        f"floor(greatest(least(asinh({mean}), 31), -31) * {cells_per_unit}) + {grid_offset}"
        for mean in mean_exprs
    )
    return F.expr(
        f"""aggregate(array({cells_sql}), array_repeat(0L, {_Z_ORDER_BITS}), (digits, cell) ->
                transform(digits, (digit, i) ->
                    shiftleft(digit, 1) | getbit(cell, {_Z_ORDER_BITS - 1} - i)))"""
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    squares = (
        f"coalesce(({component}) * ({component}), 0D)" for component in components
    )
    return F.expr(f"sqrt({' + '.join(squares)})")


class NeighbourSearch:
    """Spatial index for the ``k`` nearest points by Euclidean distance, with ties broken by lowest id.

    Points are sorted along a space-filling curve and grouped into a tree of bounding boxes, which
    is traversed with one join per level. Each box stores one of its points as a representative.
    Boxes farther from a query than its ``k``-th nearest representative are pruned, which never
    discards a true neighbour. Pruning is more effective in fewer dimensions.
    """

    def __init__(
        self, points_df: DataFrame, point_id_col: str, coord_cols: Sequence[str], k: int
    ) -> None:
        self.k = k
        self._point_id = point_id_col
        self._coordinates = list(coord_cols)
        self._axes = range(len(coord_cols))
        # Among points with identical coordinates, only the k lowest ids can be selected.
        eligible_df = top_per_key(points_df, coord_cols, [point_id_col], k, "_copy")
        z_order_df = eligible_df.select(
            point_id_col, *coord_cols, _z_order_key(coord_cols).alias("_curve")
        )
        leaves_df = assign_row_numbers(
            z_order_df, "_position", ["_curve", point_id_col]
        ).select(
            point_id_col,
            F.expr("_position - 1 AS _box"),
            *(F.col(name).alias(f"_at{i}") for i, name in enumerate(coord_cols)),
        )
        self._levels = self._boxed(leaves_df)

    def nearest(
        self, queries_df: DataFrame, query_id_col: str, within: str | None = None
    ) -> DataFrame:
        """Return each query's neighbour ids with ``match_rank``, ``distance`` and ``location``.

        ``queries_df`` must have the same coordinate columns as the points. Null query coordinates
        are excluded from the distance. ``within`` optionally names a column with each query's
        maximum search radius, which speeds up the search.
        """
        (top_level_df, top_count), *lower_levels = reversed(self._levels)
        radius = F.col(within) if within else F.lit(math.inf)
        search_df = queries_df.select(
            query_id_col, *self._coordinates, radius.alias("_radius")
        )
        # Queries are small but compute-heavy, so repartition explicitly to prevent size-based coalescing.
        repartitioned_df = search_df.repartition(
            shuffle_partitions(queries_df.sparkSession), query_id_col
        )
        top_box_ids = F.expr(f"explode(sequence(0L, {max(top_count - 1, 0)}L))")
        candidates_df = repartitioned_df.withColumn("_box", top_box_ids).join(
            F.broadcast(top_level_df), "_box"
        )
        for boxes_df, box_count in lower_levels:
            children_df = boxes_df.withColumn("_parent", F.expr(f"_box div {FAN_OUT}"))
            if box_count * len(self._axes) <= BROADCAST_COORDINATES:
                children_df = F.broadcast(children_df)
            candidates_df = self._worth_opening(candidates_df, query_id_col).join(
                children_df, "_parent"
            )
        distance = self._distance_to_point()
        distances_df = candidates_df.filter(distance <= F.col("_radius")).select(
            query_id_col,
            self._point_id,
            distance.alias("distance"),
            F.array(*(f"_at{i}" for i in self._axes)).alias("location"),
        )
        return top_per_key(
            distances_df,
            [query_id_col],
            ["distance", self._point_id],
            self.k,
            "match_rank",
        )

    def _boxed(self, leaves_df: DataFrame) -> list[tuple[DataFrame, int]]:
        """Build the bounding box tree and return each level with its row count, leaves first."""
        box_count, leaves_per_box = leaves_df.count(), 1
        levels = [(leaves_df, box_count)]
        while box_count > TOP_BOXES:
            box_count = math.ceil(box_count / FAN_OUT)
            leaves_per_box = leaves_per_box * FAN_OUT
            centre_offset = (
                f"abs(_box % {leaves_per_box} - {leaves_per_box / 2 - 0.25}D)"
            )
            boxes_df = leaves_df.groupBy(
                F.expr(f"_box div {leaves_per_box} AS _outer")
            ).agg(
                *(F.expr(f"min(_at{i}) AS _low{i}") for i in self._axes),
                *(F.expr(f"max(_at{i}) AS _high{i}") for i in self._axes),
                *(
                    F.expr(f"min_by(_at{i}, {centre_offset}) AS _at{i}")
                    for i in self._axes
                ),
            )
            levels.append(
                (materialize(boxes_df.withColumnRenamed("_outer", "_box")), box_count)
            )
        return levels

    def _worth_opening(self, candidates_df: DataFrame, query_id_col: str) -> DataFrame:
        """Tighten each query's search radius using its candidate boxes, and prune those outside it."""
        distance_window = (
            Window.partitionBy(query_id_col)
            .orderBy("_to_point")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        new_radius = F.least(
            "_radius", F.nth_value("_to_point", self.k).over(distance_window)
        )
        return (
            candidates_df.withColumn("_to_box", self._distance_to_box())
            .filter("_to_box <= _radius")
            .withColumn("_to_point", self._distance_to_point())
            .withColumn("_radius", new_radius)
            .filter("_to_box <= _radius")
            .select(
                query_id_col,
                *self._coordinates,
                "_radius",
                F.col("_box").alias("_parent"),
            )
        )

    def _distance_to_point(self) -> Column:
        return _euclidean_norm(
            f"`{name}` - _at{i}" for i, name in enumerate(self._coordinates)
        )

    def _distance_to_box(self) -> Column:
        return _euclidean_norm(
            f"greatest(_low{i} - `{name}`, `{name}` - _high{i}, 0D)"
            for i, name in enumerate(self._coordinates)
        )
