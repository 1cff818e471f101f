"""Pay bands: k-means on the logarithms of the employees' peaks.

MLlib's k-means starts at random and may return fewer clusters than asked for. This one starts from
groups of equal size, so it is repeatable and never worse than they are, and it refills an empty band.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from peakpay.models.observations import get_positive_peaks
from peakpay.operators.ordered import cumulative_counts

#: The logarithm of a 32-bit salary is below 22, so a pass returns at most 2,200 cells and one per band.
_BIN_WIDTH = 0.01


def salary_bands(
    records: DataFrame, bands: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Each qualifying employee with a positive peak, their ``band`` from 1 upwards, and its ``centre``.

    A centre is on the logarithmic scale and within ``tolerance`` of its members' mean.
    """
    if bands < 1 or tolerance <= 0:
        raise ValueError(
            f"Bands and tolerance must be positive, not {bands} and {tolerance}"
        )
    peaks = get_positive_peaks(records)
    centres = _fit_centroids(peaks, bands, tolerance)
    centre = get(lit(centres).cast("array<double>"), _nearest_centroid(centres))
    return peaks.select(
        "employee_id",
        "peak",
        (_nearest_centroid(centres) + 1).alias("band"),
        centre.alias("centre"),
    )


def _fit_centroids(peaks: DataFrame, bands: int, tolerance: float) -> list[float]:
    """Lloyd's iteration. A pass sums each band in narrow cells, on which many steps follow without a pass."""
    centres = _equal_group_means(peaks, bands)
    refined = False
    while centres:
        cells = _collect_bins(peaks, centres)
        members = _summarize_bands(cells, cells["band"])
        widths = members["high"] - members["low"]
        if len(members) < bands and widths.max() > 0:
            centres = sorted(
                [*members["mean"], float(members["high"][widths.idxmax()])]
            )
            refined = False
        elif (
            refined
            and len(members) == len(centres)
            and (members["mean"] - centres).abs().max() <= tolerance
        ):
            break
        else:
            centres = _refine_centroids(cells, members)
            refined = True
    return centres


def _equal_group_means(peaks: DataFrame, groups: int) -> list[float]:
    """The means of the sorted peaks cut into groups as equal in size as possible, larger groups first."""
    total = col("group_size")
    last = col("at_or_below")
    ends = [
        n * floor(total / groups) + least(lit(n), total % groups)
        for n in range(groups + 1)
    ]

    def mean_between(start: Column, end: Column) -> Column:
        inside = greatest(
            least(last, end) - greatest(last - col("count"), start), lit(0)
        )
        return try_divide(F.sum(inside * log("peak")), F.sum(inside))

    histogram = cumulative_counts(
        peaks.withColumn("company", lit(0)), "company", "peak"
    )
    means = histogram.agg(
        *(mean_between(start, end) for start, end in pairwise(ends))
    ).first()
    return sorted(mean for mean in means if mean is not None)


def _collect_bins(peaks: DataFrame, centres: Sequence[float]) -> pd.DataFrame:
    value = col("log_peak")
    cells = peaks.groupBy(
        _nearest_centroid(centres).alias("band"),
        floor(value / _BIN_WIDTH).alias("cell"),
    ).agg(
        count("*").alias("size"),
        F.sum(value).alias("total"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return cells.toPandas().sort_values("low")


def _summarize_bands(cells: pd.DataFrame, band: Sequence[int]) -> pd.DataFrame:
    members = cells.groupby(band).agg(
        {"size": "sum", "total": "sum", "low": "min", "high": "max"}
    )
    return members.assign(mean=members["total"] / members["size"])


def _refine_centroids(cells: pd.DataFrame, members: pd.DataFrame) -> list[float]:
    """Move whole cells to their nearest band until that brings nothing new or would empty a band."""
    seen = set()
    while (means := tuple(members["mean"])) not in seen:
        seen.add(means)
        moved = _summarize_bands(
            cells,
            np.searchsorted(_band_boundaries(means), cells["total"] / cells["size"]),
        )
        if len(moved) == len(members):
            members = moved
    return list(means)


def _nearest_centroid(centres: Sequence[float]) -> Column:
    """The index of the nearest of the sorted centres."""
    return sum(
        (
            (col("log_peak") > border).cast("int")
            for border in _band_boundaries(centres)
        ),
        lit(0),
    )


def _band_boundaries(centres: Sequence[float]) -> list[float]:
    return [(lower + upper) / 2 for lower, upper in pairwise(centres)]
