"""Skew-aware window functions over ordered groups.

A standard window sorts each group in one task. This module samples the input to find oversized groups and
range-partitions each into consecutive slices. The window runs per slice, and its result is combined with
one partial aggregate from each relevant slice. Sampling only affects load balancing: results are exact for
any slice boundaries. The number of slices is capped, which bounds the data collected or broadcast.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from peakpay.functions.constants import complex_literal
from peakpay.operators.skew import SAMPLES_PER_SLICE, sample_for_slicing

_SLICE = "_slice"

# Upper bounds for an aggregate's window frame. Every frame starts at the first row of the group.
PRECEDING_ROWS = -1
THROUGH_CURRENT_ROW = Window.currentRow
WHOLE_GROUP = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate and the function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    covers: int


def running_max(value: Column | str, frame_end: int) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value, frame_end)


def running_sum(value: Column | str, frame_end: int) -> RunningAggregate:
    return RunningAggregate(
        F.sum, lambda left, right: coalesce(left + right, left, right), value, frame_end
    )


def running_count(frame_end: int) -> RunningAggregate:
    return running_sum(lit(1), frame_end)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by one key and sorted within each group. All steps share one shuffle and one sort.

    The key and order columns must be non-null integers, and rows that tie on them must be exact duplicates.
    Duplicates may or may not be preserved, so deduplicate with :meth:`with_previous` before counting such rows.
    """

    _sliced: DataFrame
    _key: str
    _order: Sequence[str]
    #: Sorted slice boundaries: the key and order columns of the last row of each slice but a group's last.
    _cuts: Sequence[Row]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        grouped_from: DataFrame | None = None,
    ) -> Self:
        """Sample and group ``df``, which should be materialized or cheap to compute.

        If ``df`` is an aggregation by the key and order columns, pass its input as ``grouped_from`` to
        sample that instead.
        """
        sample_df = sample_for_slicing(
            (df if grouped_from is None else grouped_from).select(key, *order_by)
        )
        sample_counts = Counter(
            [] if sample_df is None else _filter_large_groups(sample_df, key).collect()
        )
        if grouped_from is not None:
            boundaries = _select_slice_boundaries(sample_counts)
        elif max(sample_counts.values(), default=0) > SAMPLES_PER_SLICE:
            # A boundary cannot split duplicates, so deduplicate before the shuffle if they would fill a slice.
            df = df.distinct()
            boundaries = _select_slice_boundaries(sample_counts)
        else:
            boundaries = _select_slice_boundaries(sample_counts.elements())
        return cls(
            _with_slice(df, key, order_by, boundaries), key, order_by, boundaries
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE)

    def with_previous(self) -> Self:
        """Deduplicate rows and add ``previous``: the preceding row's order columns, or nulls if there is none."""
        boundaries = _to_array_literal(
            self._cuts, self._sliced.select(self._key, *self._order).schema
        )
        lagged, boundary = col("_lagged"), col("_cut")
        is_duplicate = reduce(
            and_, (lagged[name].eqNullSafe(col(name)) for name in self._order)
        )
        # The boundary is the last row of the preceding slice, so no cross-slice lookup is needed.
        prev_boundary = when(boundary[self._key] == col(self._key), boundary)
        deduplicated_df = (
            self._sliced.withColumn(
                "_lagged",
                self._per_order_column(lambda name: lag(name).over(self._in_slice)),
            )
            .filter(~is_duplicate)
            .withColumn("_cut", get(boundaries, col(_SLICE) - 1))
            .withColumn(
                "previous",
                self._per_order_column(
                    lambda name: coalesce(lagged[name], prev_boundary[name])
                ),
            )
        )
        return replace(self, _sliced=deduplicated_df.drop("_lagged", "_cut"))

    def annotate(self, **aggregates: RunningAggregate) -> Self:
        """Add one column per named aggregate."""
        partial_cols = {
            name: agg.aggregate(agg.value).over(
                _cumulative_window(self._in_slice, agg.covers)
            )
            for name, agg in aggregates.items()
        }
        sliced_df = self._sliced.withColumns(partial_cols)
        if self._cuts:
            sliced_df = sliced_df.join(
                broadcast(self._carried(aggregates)), [self._key, _SLICE], "left"
            )
            merged_cols = {}
            for name, agg in aggregates.items():
                combine = coalesce if agg.covers == WHOLE_GROUP else agg.combine
                merged_cols[name] = combine(col("_carried")[name], col(name))
            sliced_df = sliced_df.withColumns(merged_cols).drop("_carried")
        return replace(self, _sliced=sliced_df)

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(self._key, _SLICE).orderBy(*self._order)

    def _per_order_column(self, build_expr: Callable[[str], Column]) -> Column:
        return struct(*(build_expr(name).alias(name) for name in self._order))

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a split group, aggregate the preceding slices, or all slices for a group total."""
        partials_df = (
            self._sliced.filter(_is_split_group(self._key, self._cuts))
            .groupBy(self._key, _SLICE)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        group_window = Window.partitionBy(self._key).orderBy(_SLICE)
        carry_cols = []
        for name, agg in aggregates.items():
            frame_end = WHOLE_GROUP if agg.covers == WHOLE_GROUP else PRECEDING_ROWS
            carry_cols.append(
                agg.aggregate(name)
                .over(_cumulative_window(group_window, frame_end))
                .alias(name)
            )
        return partials_df.select(
            self._key, _SLICE, struct(*carry_cols).alias("_carried")
        )


def cumulative_counts(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each group's histogram of ``value_col``: ``count``, cumulative ``at_or_below`` and ``group_size``.

    Exact ranks and quantiles can be derived from it. Equal values are aggregated before sorting.
    """
    histogram = OrderedGroups.of(
        df.groupBy(key, value_col).count(), key, [value_col], grouped_from=df
    )
    return histogram.annotate(
        at_or_below=running_sum("count", THROUGH_CURRENT_ROW),
        group_size=running_sum("count", WHOLE_GROUP),
    ).rows


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _filter_large_groups(sample_df: DataFrame, key: str) -> DataFrame:
    """Keep sampled rows from groups larger than one slice. Only these rows can become slice boundaries."""
    counted_df = sample_df.withColumn(
        "_sampled", count("*").over(Window.partitionBy(key))
    )
    return counted_df.filter(col("_sampled") > SAMPLES_PER_SLICE).drop("_sampled")


def _select_slice_boundaries(sample: Iterable[Row]) -> list[Row]:
    groups = (list(group) for _, group in groupby(sorted(sample), key=itemgetter(0)))
    return [
        boundary
        for group in groups
        for boundary in group[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def _is_split_group(key: str, boundaries: Sequence[Row]) -> Column:
    return col(key).isin(sorted({boundary[key] for boundary in boundaries}))


def _with_slice(
    df: DataFrame, key: str, order_by: Sequence[str], boundaries: Sequence[Row]
) -> DataFrame:
    """Add each row's slice index: the number of ``boundaries`` below the row, or 0 if its group is not split.

    The binary search is unrolled into one projection per step so that Spark can generate code for it.
    """
    schema = df.select(key, *order_by).schema.toNullable()
    sort_key = when(
        _is_split_group(key, boundaries), struct(key, *order_by).cast(schema)
    )
    sliced_df = df.withColumns({_SLICE: lit(0), "_position": sort_key})
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = _to_array_literal(boundaries[2**level - 1 :: 2 ** (level + 1)], schema)
        above_pivot = when(get(pivots, _SLICE) < col("_position"), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(_SLICE, 2 * col(_SLICE) + above_pivot)
    return sliced_df.drop("_position")


def _to_array_literal(rows: Sequence[Row], schema: StructType) -> Column:
    return complex_literal([row.asDict() for row in rows], ArrayType(schema))
