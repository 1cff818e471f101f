"""Exact candidate verification that counts matches without emitting every pair.

Each candidate group is split into blocks, and a task compares one pair of blocks (a tile) at a time. A small group
fits in one tile. In a large group, each set is first encoded as an ``offset``: its symmetric difference from the
centroid, the shingles present in most of the group's sets. This preserves distances and divides the sets into zones:

* ``CORE`` sets are close enough to the centroid that every pair matches, by the triangle inequality.
* ``REMOTE`` sets have so many shingles found in no other set that no pair matches.
* ``FRINGE`` sets are all the rest.

Core-core and remote-remote tiles are skipped. This avoids quadratic work both for large groups of near duplicates
and for large groups of distinct texts that share a template, while keeping the result exact.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from peakpay.limits import get_shuffle_partitions
from peakpay.llm.similarity.kernels import compare_tiles
from peakpay.llm.similarity.settings import JoinSettings
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

CORE, FRINGE, REMOTE = ZONES = range(3)

_TILE_COLUMNS = ("group", "low", "high", "block", "node", "copies", "size", "offset")
#: Target tiles per partition when splitting a large group, subject to the minimum block size below.
_TILES_PER_PARTITION = 4
_MIN_BLOCK_SETS = 64


def verify_candidates(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify the materialized candidates in ``members`` (``node``, ``group``, ``copies`` count and ``shingles``).

    Return ``node``, ``root`` and ``n_links``. Summing ``n_links`` per node gives the number of matching documents
    other than its exact duplicates. The (node, root) edges have the same connected components as the match graph.
    """
    members = members.withColumn("size", F.size("shingles").cast("long"))
    n_blocks = _block_count(col("size"), settings)
    groups_df = members.groupBy("group").agg(
        count("*").alias("n_sets"), n_blocks.alias("n")
    )
    large_groups = materialize_with_metrics(
        groups_df.filter((col("n") > 1) & (col("n_sets") > 2)).drop("n"), "large-groups"
    )
    if not large_groups.count:
        return _compare(_build_single_tiles(members), settings)
    zoned_df = materialize(_assign_zones(members, large_groups, settings), "zoned-sets")
    zoned_df = lookup_join(
        zoned_df,
        materialize_with_metrics(
            _compute_group_layouts(zoned_df, settings), "group-layouts"
        ),
        ["group"],
    )
    tiles = _build_single_tiles(
        lookup_join(members, large_groups, ["group"], "left_anti")
    ).unionByName(_build_unresolved_tiles(zoned_df))
    n_core_matches = col("core_copies") - col("copies")
    core_matches_df = zoned_df.filter(col("zone") == CORE).select(
        "node", "core_root", n_core_matches
    )
    return _compare(tiles, settings).union(core_matches_df)


def _compare(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    partitioned_df = tiles.repartition("group", "low", "high").sortWithinPartitions(
        "group", "low", "high", "node"
    )
    return partitioned_df.mapInArrow(
        partial(compare_tiles, settings=settings), "node long, root long, n_links long"
    )


def _block_count(size: Column, settings: JoinSettings) -> Column:
    """Return an aggregate expression for the number of blocks needed by sets with a non-null ``size``."""
    return ceil(
        greatest(
            count(size) / settings.block_sets, F.sum(size) / settings.block_shingles
        )
    )


def _build_single_tiles(members: DataFrame) -> DataFrame:
    tiles = members.withColumns(
        dict.fromkeys(["low", "high", "block"], lit(0).cast("long"))
    )
    return tiles.withColumnRenamed("shingles", "offset").select(*_TILE_COLUMNS)


def _assign_zones(
    members: DataFrame, large: MaterializedResult, settings: JoinSettings
) -> DataFrame:
    """Compute the ``offset`` and ``zone`` of each set in the ``large`` groups."""
    members = lookup_join(members, large, ["group"])
    is_unique = col("holders") == 1
    is_majority = 2 * col("holders") > col("n_sets")
    counts_df = (
        members.select("group", "n_sets", "node", explode("shingles").alias("shingle"))
        .groupBy("group", "n_sets", "shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
    )
    counts_df = materialize(counts_df.filter(is_unique | is_majority), "shingle-counts")
    unique_counts_df = (
        counts_df.filter(is_unique).groupBy("node").agg(count("*").alias("n_own"))
    )
    # A centroid has fewer than twice as many shingles as the average set in its group.
    centroids_df = (
        counts_df.filter(is_majority)
        .groupBy("group")
        .agg(collect_list("shingle").alias("centre"))
    )
    centroid = coalesce("centre", array())
    symmetric_diff = concat(
        array_except("shingles", centroid), array_except(centroid, "shingles")
    )
    zone = (
        when(settings.allows(F.size("offset").cast("long"), col("size")), CORE)
        .when(settings.allows(coalesce("n_own", lit(0)), col("size")), FRINGE)
        .otherwise(REMOTE)
    )
    return (
        lookup_join(
            members,
            materialize_with_metrics(centroids_df, "centres"),
            ["group"],
            "left",
        )
        .select("group", "node", "copies", "size", symmetric_diff.alias("offset"))
        .join(unique_counts_df, "node", "left")
        .select("group", "node", "copies", "size", "offset", zone.alias("zone"))
    )


def _compute_group_layouts(zoned_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each group's ``blocks`` count per zone, and the smallest node and document count of its core."""
    target_blocks = math.isqrt(
        2 * _TILES_PER_PARTITION * get_shuffle_partitions(zoned_df.sparkSession)
    )

    def count_zone_blocks(zone: int) -> Column:
        size = when(col("zone") == zone, F.size("offset"))
        blocks_for_parallelism = least(
            floor(count(size) / _MIN_BLOCK_SETS), lit(target_blocks)
        )
        return greatest(_block_count(size, settings), blocks_for_parallelism)

    return zoned_df.groupBy("group").agg(
        array(*map(count_zone_blocks, ZONES)).alias("blocks"),
        F.min(when(col("zone") == CORE, col("node"))).alias("core_root"),
        F.sum(when(col("zone") == CORE, col("copies"))).alias("core_copies"),
    )


def _build_unresolved_tiles(zoned_df: DataFrame) -> DataFrame:
    """Replicate each set once per block it must still be compared with. Blocks are ordered core, fringe, remote."""
    zone, blocks = col("zone"), col("blocks")
    zone_starts = array(lit(0), blocks[CORE], blocks[CORE] + blocks[FRINGE])
    start = when(zone == CORE, zone_starts[FRINGE]).otherwise(0)
    end = zone_starts[REMOTE] + when(zone == REMOTE, 0).otherwise(blocks[REMOTE])
    return (
        zoned_df.withColumn(
            "block", zone_starts[zone] + pmod(xxhash64("node"), blocks[zone])
        )
        .withColumn("other", explode(when(start < end, sequence(start, end - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_COLUMNS)
    )
