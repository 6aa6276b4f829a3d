"""Exact k-nearest-neighbour search by Manhattan distance, without an all-pairs comparison.

1. Items with identical coordinates are collapsed into one *point*, which retains only the items that could
   be returned as neighbours. A fabric composition shared by a third of the catalogue is searched only once.
2. Points are indexed on grids of increasing cell size. A cell with enough items gives an upper bound on
   the search radius of its points.
3. Each query point probes the cells within that radius, on the grid of matching resolution. A cell's
   bounding box is used to prune the cell or tighten the radius, and dense cells are subdivided using the next
   finer grid. A query is therefore compared only with the near edge of a dense cluster, however distant.

The grid search shuffles dozens of rows per point, which is only worthwhile for large groups. Small groups can
instead be brute-forced in one task (or a few, if there are many queries), shuffling only the nearest pairs.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfledger.operators.skew import (
    SALT_COL,
    add_salt,
    hot_keys,
    hint_sort_merge_join,
    salted_join,
    repartition_by_keys,
)
from shelfledger.workspace import materialize

# Cell sizes are tuned for percentages. The last grid is a single cell, so values on any other scale still work.
CELL_SIZES = [*(2.0**power for power in range(-2, 8)), math.inf]
# The radius is a loose upper bound. In large groups, most points find their neighbours within these fractions of it.
INITIAL_SEARCH_FRACTIONS = (0.25, 0.5)
POINTS_PER_CELL = 16


class _SearchInputs(NamedTuple):
    """Search inputs: ``origins`` (one row per query point and ``only_kind``) and the candidate ``points``."""

    origins: DataFrame
    points: DataFrame


@dataclass(frozen=True)
class NeighborSearch:
    """Find each item's ``k`` nearest neighbours with the same ``within`` values and a different ``kind``.

    Ties are broken by the smallest ``key``, which must be unique among an item's candidates. The named
    columns must not contain nulls. Groups with at most ``small_group`` candidate points use brute force
    instead of the grid search; the results are identical.
    """

    key: str
    within: Sequence[str]
    kind: str
    coordinates: Sequence[str]
    k: int
    points_per_task: int = 2_000
    max_distance: float = math.inf
    small_group: int = 0

    def find(
        self,
        items: DataFrame,
        asking: Column | None = None,
        offered: Column | None = None,
    ) -> DataFrame:
        """Return one row per item and neighbour, with ``neighbor_rank``, ``distance`` and ``neighbor``.

        ``neighbor`` is a struct of the neighbour's columns, excluding ``within`` and the coordinates. The
        optional ``asking`` predicate selects the query items, and ``offered`` selects the candidate
        neighbours. ``items`` is read several times, so materialize it first.
        """
        queries_df, candidates_df = (
            items if predicate is None else items.filter(predicate)
            for predicate in (asking, offered)
        )
        small_groups, large_groups = self._by_group_size(
            self._sides(queries_df, candidates_df)
        )
        searches = (
            (self._search_in_groups, small_groups),
            (self._search_on_grids, large_groups),
        )
        shortlists_df = reduce(
            DataFrame.unionByName,
            (search(*inputs) for search, inputs in searches if inputs),
        )

        eligible = F.filter("shortlist", lambda entry: entry["kind"] != col(self.kind))
        return (
            salted_join(queries_df, shortlists_df, self._point, [self.key])
            .select(
                *items.columns,
                posexplode(F.slice(eligible, 1, self.k)).alias("place", "entry"),
            )
            .select(
                *items.columns,
                (col("place") + 1).alias("neighbor_rank"),
                "entry.distance",
                "entry.neighbor",
            )
        )

    def count_comparisons(self, items: DataFrame) -> int:
        """Count the point pairs compared when searching ``items``, as an estimate of the search cost."""
        small_groups, large_groups = self._by_group_size(self._sides(items, items))
        n_pairs = (
            self._pairs_in_groups(
                self._once_per_point(small_groups.origins), small_groups.points
            ).count()
            if small_groups
            else 0
        )
        if large_groups:
            grids_df = self._on_grids(large_groups.points)
            cells_df = self._cells(grids_df)
            n_pairs += self._pairs(
                self._radii(large_groups.origins, cells_df), grids_df, cells_df
            ).count()
        return n_pairs

    @property
    def _point(self) -> list[str]:
        return [*self.coordinates, *self.within]

    @property
    def _cell(self) -> list[str]:
        return [*(f"cell_{name}" for name in self.coordinates), "side", *self.within]

    def _cell_numbers(self) -> dict[str, Column]:
        return {
            f"cell_{name}": floor(col(name) / col("side")) for name in self.coordinates
        }

    def _sum_over_coordinates(self, term: Callable[[str], Column]) -> Column:
        return reduce(add, map(term, self.coordinates))

    def _shortlists(self, candidates_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Collect each point's top ``2k`` candidates in rank order, with at most ``k`` per kind.

        This guarantees that an item's top ``k`` are included, whichever kind it excludes. ``extra_cols``
        are point-level columns to pass through.
        """
        ranked_df = candidates_df.select(
            *self._point,
            *extra_cols,
            "distance",
            col("neighbor")[self.key].alias("tie_break"),
            col("neighbor")[self.kind].alias("kind"),
            "neighbor",
        )
        for partition_cols, limit in (
            ([*self._point, "kind"], self.k),
            (self._point, 2 * self.k),
        ):
            rank = row_number().over(
                Window.partitionBy(*partition_cols).orderBy("distance", "tie_break")
            )
            ranked_df = ranked_df.withColumn("place", rank).filter(
                col("place") <= limit
            )
        entries = collect_list(struct("distance", "tie_break", "kind", "neighbor"))
        return ranked_df.groupBy(*self._point, *extra_cols).agg(
            sort_array(entries).alias("shortlist")
        )

    def _suffices_for_anyone(self) -> Column:
        """Check whether a shortlist has ``k`` eligible neighbours for every query item at its point."""
        kinds = col("shortlist.kind")
        query_kinds = when(isnull("only_kind"), kinds).otherwise(array("only_kind"))
        return forall(
            query_kinds,
            lambda excluded: F.size(array_remove(kinds, excluded)) >= self.k,
        )

    def _sides(self, queries_df: DataFrame, candidates_df: DataFrame) -> _SearchInputs:
        origins_df = queries_df.select(
            *self._point, col(self.kind).alias("only_kind")
        ).distinct()
        return _SearchInputs(
            materialize(origins_df, "origins"), self._points(candidates_df)
        )

    def _points(self, items: DataFrame) -> DataFrame:
        neighbor_struct = struct(*items.drop(*self._point).columns).alias("neighbor")
        return materialize(
            self._shortlists(
                items.select("*", lit(0.0).alias("distance"), neighbor_struct)
            ),
            "points",
        )

    def _once_per_point(self, origins_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per query point, setting ``only_kind`` to null if it has several kinds."""
        only_kind = when(count("*") == 1, first("only_kind")).alias("only_kind")
        return origins_df.groupBy(*self._point).agg(only_kind, *aggregates)

    def _by_group_size(
        self, inputs: _SearchInputs
    ) -> tuple[_SearchInputs | None, _SearchInputs | None]:
        """Split the inputs into small and large groups, returning None for a part that needs no search."""
        if not self.small_group:
            return None, inputs
        group_sizes_df = inputs.points.groupBy(*self.within).agg(
            count("*").alias("n_points")
        )
        large_groups_df = materialize(
            group_sizes_df.filter(col("n_points") > self.small_group), "large-groups"
        )
        if large_groups_df.isEmpty():
            return inputs, None
        return tuple(
            _SearchInputs(
                *(df.join(large_groups_df, list(self.within), how) for df in inputs)
            )
            for how in ("left_anti", "left_semi")
        )

    def _search_in_groups(
        self, origins_df: DataFrame, points_df: DataFrame
    ) -> DataFrame:
        """Build each query point's shortlist by brute force within its group, salting groups with many queries."""
        search = self
        hot_keys_df = hot_keys(origins_df, self.within, self.small_group)
        if hot_keys_df is not None:
            origins_df, points_df = add_salt(
                origins_df, points_df, hot_keys_df, self.coordinates
            )
            search = replace(self, within=[*self.within, SALT_COL])
        return search._nearest(
            search._pairs_in_groups(
                search._radii_in_groups(origins_df, points_df), points_df
            )
        ).drop(SALT_COL)

    def _pairs_in_groups(
        self, queries_df: DataFrame, points_df: DataFrame
    ) -> DataFrame:
        """Pair each query with every ``target`` point in its group. Reduce the result before any shuffle."""
        targets_df = points_df.select(
            *self.within,
            struct(*self.coordinates).alias("target"),
            "shortlist.neighbor",
        )
        return repartition_by_keys(queries_df, self.within).join(
            hint_sort_merge_join(repartition_by_keys(targets_df, self.within)),
            list(self.within),
        )

    def _radii_in_groups(
        self, origins_df: DataFrame, points_df: DataFrame
    ) -> DataFrame:
        """Compute search radii like :meth:`_radii`, but from the whole group instead of its cells.

        Candidates are hashed into ``k`` buckets. A radius that covers the nearest candidate in every
        bucket contains at least ``k`` candidates.
        """
        pairs_df = self._pairs_in_groups(
            origins_df.withColumn("radius", lit(self.max_distance)), points_df
        )
        bucket = (
            pmod(xxhash64(col("neighbor")[self.key]), lit(self.k))
            if self.k > 1
            else lit(0)
        )
        min_distances = (
            F.min(when(bucket == i, col("distance")).otherwise(col("radius")))
            for i in range(self.k)
        )
        return (
            self._in_reach(pairs_df)
            .groupBy(*self._point, "only_kind")
            .agg(greatest(lit(0.0), *min_distances).alias("radius"))
            .transform(self._once_per_point, F.max("radius").alias("radius"))
        )

    def _search_on_grids(
        self, origins_df: DataFrame, points_df: DataFrame
    ) -> DataFrame:
        """Build each query point's shortlist from the surrounding grid cells."""
        grids_df = self._on_grids(points_df)
        cells_df = self._cells(grids_df)

        pending_df = self._radii(origins_df, cells_df)
        resolved_dfs = []
        if not cells_df.filter(col("n_points") > self.points_per_task).isEmpty():
            for fraction in INITIAL_SEARCH_FRACTIONS:
                pending_df = materialize(pending_df, "pending")
                shortlists_df = self._search(
                    pending_df.withColumn("radius", col("radius") * fraction),
                    grids_df,
                    cells_df,
                )
                resolved_dfs.append(
                    materialize(
                        shortlists_df.filter(self._suffices_for_anyone()), "settled"
                    )
                )
                pending_df = pending_df.join(resolved_dfs[-1], self._point, "left_anti")
        return reduce(
            DataFrame.unionByName,
            resolved_dfs,
            self._search(pending_df, grids_df, cells_df),
        ).drop("only_kind")

    def _on_grids(self, points_df: DataFrame) -> DataFrame:
        return points_df.withColumn("side", explode(lit(CELL_SIZES))).withColumns(
            self._cell_numbers()
        )

    def _cells(self, grids_df: DataFrame) -> DataFrame:
        """Compute each cell's point count, bounding box and most frequent kind.

        ``n_main`` counts the items of that kind, and ``n_other`` counts the rest.
        """
        bound_cols = {
            f"{prefix}_{name}": col(name)
            for prefix in ("min", "max")
            for name in self.coordinates
        }
        bbox_aggs = [
            (F.min(bound) if bound.startswith("min") else F.max(bound)).alias(bound)
            for bound in bound_cols
        ]
        return (
            grids_df.select("*", posexplode("shortlist.kind").alias("place", "kind"))
            .withColumns(bound_cols)
            .groupBy(*self._cell, "kind")
            .agg(
                count("*").alias("n"),
                count_if(col("place") == 0).alias("n_points"),
                *bbox_aggs,
            )
            .groupBy(*self._cell)
            .agg(
                F.sum("n_points").alias("n_points"),
                max_by("kind", "n").alias("main_kind"),
                F.max("n").alias("n_main"),
                (F.sum("n") - F.max("n")).alias("n_other"),
                *bbox_aggs,
            )
            .transform(materialize, "cells")
        )

    def _bound_from_cell(self) -> Column:
        """Return the distance to the farthest corner of a cell's bounding box, as an upper bound on the radius.

        The result is null unless the cell has ``k`` eligible neighbours for every item at the query point
        or covers the whole group.
        """
        far_corner_distance = self._sum_over_coordinates(
            lambda name: greatest(
                col(name) - col(f"min_{name}"), col(f"max_{name}") - col(name)
            )
        )
        has_enough_main_kind = (col("main_kind") != col("only_kind")) & (
            col("n_main") >= self.k
        )
        has_enough_candidates = (
            (col("n_other") >= self.k)
            | has_enough_main_kind
            | (col("side") == math.inf)
        )
        return when(has_enough_candidates, far_corner_distance)

    def _radii(self, origins_df: DataFrame, cells_df: DataFrame) -> DataFrame:
        """Return each query point with a ``radius`` containing its neighbours and, if unique, its ``only_kind``."""
        query_cells_df = self._on_grids(self._once_per_point(origins_df))
        return (
            query_cells_df.join(hint_sort_merge_join(cells_df), self._cell)
            .groupBy(*self._point, "only_kind")
            .agg(
                least(F.min(self._bound_from_cell()), lit(self.max_distance)).alias(
                    "radius"
                )
            )
        )

    def _search(
        self, queries_df: DataFrame, grids_df: DataFrame, cells_df: DataFrame
    ) -> DataFrame:
        """Build each query point's shortlist from the items within its ``radius``, retaining ``only_kind``."""
        return self._nearest(self._pairs(queries_df, grids_df, cells_df), "only_kind")

    def _nearest(self, pairs_df: DataFrame, *extra_cols: str) -> DataFrame:
        return self._shortlists(self._in_reach(pairs_df), *extra_cols)

    def _in_reach(self, pairs_df: DataFrame) -> DataFrame:
        """Return one row per query point and ``neighbor`` within ``radius``, excluding those of its ``only_kind``."""
        distance = self._sum_over_coordinates(
            lambda name: F.abs(col(name) - col("target")[name])
        )
        return (
            pairs_df.withColumn("distance", distance)
            .filter(col("distance") <= col("radius"))
            .withColumn("neighbor", explode("neighbor"))
            .filter(~col("neighbor")[self.kind].eqNullSafe(col("only_kind")))
        )

    def _pairs(
        self, queries_df: DataFrame, grids_df: DataFrame, cells_df: DataFrame
    ) -> DataFrame:
        """Pair each query point with every ``target`` point in the leaf cells that may contain its neighbours."""
        query_cols = [*self._point, "only_kind", "radius"]
        is_crowded = col("is_crowded")
        probe_dfs = [
            self._worth_probing(
                self._probes(queries_df).join(
                    hint_sort_merge_join(cells_df), self._cell
                )
            )
        ]
        child_cells_df = cells_df.filter(col("side") < math.inf).withColumn(
            "parent", self._cell_name(coarser=True)
        )
        while not (crowded_df := probe_dfs[-1].filter(is_crowded)).isEmpty():
            parents_df = crowded_df.select(
                *query_cols, self._cell_name().alias("parent")
            )
            probe_dfs.append(
                self._worth_probing(
                    parents_df.join(
                        hint_sort_merge_join(child_cells_df), ["parent", *self.within]
                    )
                )
            )

        leaf_probes_df = reduce(DataFrame.unionByName, probe_dfs).filter(~is_crowded)
        leaf_points_df = grids_df.join(
            hint_sort_merge_join(cells_df.filter(~self._is_crowded())),
            self._cell,
            "left_semi",
        )
        targets_df = leaf_points_df.select(
            *self._cell, struct(*self.coordinates).alias("target"), "shortlist.neighbor"
        )
        return salted_join(
            leaf_probes_df,
            targets_df,
            self._cell,
            self.coordinates,
            rows_per_task=self.points_per_task,
        )

    def _worth_probing(self, probes_df: DataFrame) -> DataFrame:
        """Tighten each query point's radius using its probed cells, then prune the cells outside that radius."""
        bbox_distance = self._sum_over_coordinates(
            lambda name: greatest(
                col(f"min_{name}") - col(name), col(name) - col(f"max_{name}"), lit(0.0)
            )
        )
        has_only_query_kind = col("main_kind").eqNullSafe(col("only_kind")) & (
            col("n_other") == 0
        )
        in_range_df = probes_df.filter(
            (bbox_distance <= col("radius")) & ~has_only_query_kind
        ).select(
            *self.coordinates,
            *self._cell,
            "only_kind",
            bbox_distance.alias("gap"),
            least("radius", self._bound_from_cell()).alias("radius"),
            self._is_crowded().alias("is_crowded"),
        )
        tightened_df = in_range_df.withColumn(
            "radius", F.min("radius").over(Window.partitionBy(*self._point))
        )
        return materialize(
            tightened_df.filter(col("gap") <= col("radius")).drop("gap"), "probes"
        )

    def _is_crowded(self) -> Column:
        return (col("n_points") > POINTS_PER_CELL) & (col("side") > CELL_SIZES[0])

    def _cell_name(self, coarser: bool = False) -> Column:
        """Return a struct identifying the cell or, if ``coarser`` is set, its parent on the next coarser grid."""
        cell_size, indices = col("side"), [
            col(f"cell_{name}") for name in self.coordinates
        ]
        if coarser:
            cell_size = when(cell_size < CELL_SIZES[-2], 2 * cell_size).otherwise(
                math.inf
            )
            indices = [
                floor(col(f"min_{name}") / cell_size) for name in self.coordinates
            ]
        return struct(cell_size.alias("side"), array(*indices).alias("numbers"))

    def _probes(self, queries_df: DataFrame) -> DataFrame:
        """Return the cells within each query point's ``radius``, on the finest grid where all are adjacent to its own."""
        cell_size = coalesce(
            *(when(col("radius") <= size, size) for size in CELL_SIZES)
        )
        probes_df = queries_df.withColumn("side", cell_size).withColumns(
            {**self._cell_numbers(), "gap": lit(0.0)}
        )
        for name in self.coordinates:
            cell_index = col(f"cell_{name}")
            offset = col("step")
            border_distance = (
                when(offset < 0, col(name) - cell_index * col("side"))
                .when(offset > 0, (cell_index + 1) * col("side") - col(name))
                .otherwise(0.0)
            )
            probes_df = (
                probes_df.withColumn("step", explode(lit([-1, 0, 1])))
                .withColumns(
                    {
                        f"cell_{name}": cell_index + offset,
                        "gap": col("gap") + border_distance,
                    }
                )
                .filter(col("gap") <= col("radius"))
            )
        return probes_df.drop("step", "gap")
