"""Candidate generation using the chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` sketch positions on average, and sets
with the same token at a sampled position form a child bucket. In expectation, a similar pair shares at least one
child, while dissimilar pairs are separated. Small buckets are compared by brute force and the rest are split again.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from peakpay.llm.expressions import array_sum, deterministic_uniform
from peakpay.llm.similarity.kernels import PARITY_BITS, TOKEN_BYTES, screen_buckets
from peakpay.llm.similarity.settings import JoinSettings
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

#: Estimated run depth before any run has completed. Only affects how many runs are in the first batch.
_ASSUMED_DEPTH = 3


def candidate_links(sets_df: DataFrame, settings: JoinSettings) -> MaterializedResult:
    """Return edges connecting similar pairs in ``sets_df`` (``node``, ``sketch``, ``parity``) at the target recall.

    A run's recall depends on the depth it reached, so runs are added until their combined recall meets the target.
    Each bucket emits fewer edges than it has sets, instead of enumerating all pairs.
    """
    depths, edge_dfs = [], []
    while settings.recall_of(depths) < settings.recall:
        planned_depths = list(depths)
        while settings.recall_of(planned_depths) < settings.recall:
            planned_depths.append(max(depths, default=_ASSUMED_DEPTH))
        new_edge_dfs, new_depths = _search(
            sets_df, range(len(depths), len(planned_depths)), settings
        )
        edge_dfs += new_edge_dfs
        depths += new_depths
    return materialize_with_metrics(
        reduce(DataFrame.unionByName, edge_dfs).distinct(), "candidate-links"
    )


def _search(
    sets_df: DataFrame, runs: Iterable[int], settings: JoinSettings
) -> tuple[list[DataFrame], list[int]]:
    """Execute a batch of runs together. Return their candidate edges and the depth each run reached."""
    depths = dict.fromkeys(runs, 0)
    edge_dfs = []
    leaf_dfs = []
    active_runs = list(depths)
    members = sets_df.withColumn("run", explode(lit(active_runs)))
    members = members.withColumn("path", xxhash64(lit(settings.seed), "run"))
    while active_runs:
        depths.update((run, depths[run] + 1) for run in active_runs)
        members = _split_buckets(members, settings)
        sizes_df = members.groupBy("path").count()
        large_buckets = materialize_with_metrics(
            sizes_df.filter(col("count") > settings.bucket_sets), "large-buckets"
        )
        if not large_buckets.count:
            leaf_dfs.append(members)
            break
        joined_df = lookup_join(members, large_buckets, ["path"], "left")
        leaf_dfs.append(joined_df.filter(col("count").isNull()).drop("count"))
        members = materialize(
            joined_df.filter(col("count").isNotNull()).drop("count"), "bucket-members"
        )
        buckets = materialize_with_metrics(
            _find_bucket_hubs(members, settings),
            "hubs",
            runs=collect_set(when(isnull("hub"), col("run"))),
        )
        members = lookup_join(members, buckets, ["run", "path"])
        edge_dfs.append(
            members.filter(col("hub") < col("node"))
            .select("hub", "node")
            .toDF("source", "target")
        )
        members = members.filter(col("hub").isNull()).drop("hub")
        active_runs = buckets.totals["runs"]
    leaves_df = reduce(DataFrame.unionByName, leaf_dfs).select("path", "node", "sketch")
    leaves_df = leaves_df.repartition("path").sortWithinPartitions("path", "node")
    leaf_edges_df = leaves_df.mapInArrow(
        partial(screen_buckets, settings=settings), "source long, target long"
    )
    return [*edge_dfs, leaf_edges_df], list(depths.values())


def _split_buckets(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each set to one child bucket per sampled sketch position. Buckets are keyed by their ``path`` hash."""
    n_branches = floor(1 / settings.threshold + deterministic_uniform("path"))
    position = pmod(xxhash64("path", "branch"), lit(settings.sketch_size)).cast("int")
    token = substring("sketch", position * TOKEN_BYTES + 1, TOKEN_BYTES)
    branches_df = members.withColumn("branch", explode(sequence(lit(1), n_branches)))
    return branches_df.withColumn("path", xxhash64("path", "branch", token)).drop(
        "branch"
    )


def _find_bucket_hubs(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per bucket, with its smallest node as ``hub`` if its sets are too similar to split.

    These dense buckets go to exact verification as a whole. Mean similarity is estimated from parity bit
    counts, since two sets match on a bit with probability ``(1 + similarity) / 2``.
    """
    bit_counts = array(
        *(expr(f"sum(getbit(parity, {bit}))") for bit in range(PARITY_BITS))
    )
    similarity = (
        array_sum(transform("ones", lambda n: (2 * n / col("size") - 1) ** 2), "double")
        / PARITY_BITS
    )
    is_dense = similarity >= settings.min_shared_tokens / settings.sketch_size
    buckets_df = members.groupBy("run", "path").agg(
        bit_counts.alias("ones"), count("*").alias("size"), F.min("node").alias("node")
    )
    return buckets_df.select("run", "path", when(is_dense, col("node")).alias("hub"))
