"""Sketch-based queries for cases that do not need a full, exact aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from peakpay.functions.periods import pay_year
from peakpay.operators.sketches import (
    build_bloom_filter,
    find_heavy_hitters,
    probe_bloom_filter,
)
from peakpay.plans.report import qualifies, summarize_employees
from peakpay.sources.parquet import write_parquet
from peakpay.sources.scratch import temporary_scratch

#: 2^14 registers: a sketch stays within 16 kB and has a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

#: A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 5_000
PER_MILLE = (10, 250, 500, 750, 900, 990, 999)


def headcount_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of employee IDs and an exact ``records`` count per department and year.

    Sketches of other records can be appended as extra rows; :func:`estimate_headcounts` merges them.
    """
    return records.groupBy("department_id", pay_year().alias("pay_year")).agg(
        count("*").alias("records"),
        hll_sketch_agg("employee_id", _HLL_REGISTER_BITS).alias("sketch"),
    )


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employee counts per department, per year and company-wide, using only the sketches."""

    def build_group_key(grain: str, key):
        return struct(lit(grain).alias("grain"), key.alias("group_key"))

    group_keys = array(
        build_group_key("department", col("department_id")),
        build_group_key("year", col("pay_year")),
        build_group_key("company", lit(0)),
    )
    return (
        sketches.select(inline(group_keys), "records", "sketch")
        .groupBy("grain", "group_key")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"),
        )
    )


def salary_quantiles(
    records: DataFrame, per_mille: tuple[int, ...] = PER_MILLE
) -> DataFrame:
    """Compute approximate salary quantiles per year. Each quantile is an actual salary from that year."""
    quantiles = percentile_approx(
        "salary", [level / 1000 for level in per_mille], _QUANTILE_ACCURACY
    )
    return (
        records.groupBy(pay_year().alias("pay_year"))
        .agg(count("*").alias("records"), quantiles.alias("quantiles"))
        .select(
            "pay_year", "records", posexplode("quantiles").alias("position", "salary")
        )
        .select(
            "pay_year",
            get(lit(list(per_mille)), "position").alias("per_mille"),
            "records",
            "salary",
        )
    )


def find_heavy_hitter_employees(records: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return employee IDs that make up at least ``1 / one_in`` of all records, such as shared accounts."""
    return find_heavy_hitters(records, ["employee_id"], one_in).withColumnRenamed(
        "key_rows", "records"
    )


def write_exclusion_filter(history: DataFrame, output_path: str) -> DataFrame:
    """Write a Bloom filter of the employees who appear in several departments, and return it."""
    excluded_df = (
        summarize_employees(history).filter(~qualifies()).select("employee_id")
    )
    with temporary_scratch(history.sparkSession, "excluded") as scratch_dir:
        return write_parquet(
            build_bloom_filter(write_parquet(excluded_df, scratch_dir), "employee_id"),
            output_path,
        )


def screen_deliveries(deliveries: DataFrame, exclusion_filter: DataFrame) -> DataFrame:
    """Return a ``records`` count and ``maybe_excluded`` flag (no false negatives) per employee in ``deliveries``."""
    employees = (
        deliveries.filter(col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(count("*").alias("records"))
    )
    return probe_bloom_filter(
        employees, exclusion_filter, "employee_id", "maybe_excluded"
    )
