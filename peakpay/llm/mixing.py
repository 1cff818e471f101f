"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of source, language and topic. The cells' token weights are
rescaled to match each margin's targets in turn until they converge. Each document is then sampled with the
probability that gives its cell the fitted weight. Only aggregates are shuffled, never text, and no task runs Python.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from peakpay.functions.constants import complex_literal
from peakpay.llm.expressions import text_or_empty, deterministic_uniform, split_words
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
    write_with_metrics,
    rolling_checkpoint,
)

#: Maximum number of cells to aggregate in a single task. Larger inputs use a shuffle, with the same result.
_CELLS_PER_TASK = 100_000
#: Cap on the sampling rate, which would otherwise grow without bound for a cell with too few tokens.
_MAX_RATE = 1e12
_CONTENT_WORD_BYTES = 6


@dataclass(frozen=True)
class Margin:
    """A dimension that groups documents into classes, with a target token share for each class.

    ``weights`` are relative, and unlisted classes get weight 0. If omitted, each class is weighted by its token count
    raised to ``exponent``: 1 preserves the corpus's proportions and 0 makes them uniform. Classes are compared as
    strings, and null is a separate class.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("Weights must be finite and not negative")


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: named ``margins`` and the sample size as a fraction of the corpus's tokens.

    Sampling is without replacement. A class with too few tokens for its target is included in full, and the sample
    matches the targets as closely as that allows. :func:`mixture_report` shows any shortfall.
    """

    margins: Mapping[str, Margin]
    token_share: float = 0.5
    #: Token count per document, with null treated as 0. Defaults to the word count of ``text``.
    tokens: Column | None = None
    seed: int = 0
    #: Fitting has converged when a sweep over all margins reallocates less than this fraction of the sample's tokens.
    tolerance: float = 1e-3
    max_sweeps: int = 100

    def __post_init__(self):
        if not (self.margins and 0 < self.token_share <= 1):
            raise ValueError("A mixture needs a margin and a token share in (0, 1]")


def tempered_mixture(topic: Column | str | None = None) -> Mixture:
    """Return a temperature-scaled mixture of half the tokens that downweights large sources, languages and topics."""
    topic = minhash_topic("text") if topic is None else topic
    exponents = {
        "source": ("source", 0.5),
        "lang": ("lang", 0.7),
        "topic": (topic, 0.7),
    }
    return Mixture(
        {
            name: Margin(value, exponent=exponent)
            for name, (value, exponent) in exponents.items()
        }
    )


def minhash_topic(text: Column | str, num_topics: int = 8) -> Column:
    """Derive a topic id for unlabelled corpora from a MinHash of the text's longer words, or null if it has none.

    The more vocabulary two texts share, the more likely they are to get the same topic.
    """
    content_words = F.filter(
        split_words(text_or_empty(text)),
        lambda word: octet_length(word) >= _CONTENT_WORD_BYTES,
    )
    return pmod(
        array_min(transform(content_words, lambda word: xxhash64(word))),
        lit(num_topics),
    )


def get_sampling_decisions(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, class in each margin, ``n_tokens``, ``probability`` and ``sampled`` flag.

    A document without tokens has probability 0. The random draw is a hash of the seed, id and text, so it is
    independent of partitioning and duplicate rows get the same decision.
    """
    decisions = _with_sampling_decisions(documents, mixture)
    return decisions.select(
        "document.doc_id", "cell.*", "n_tokens", "probability", "sampled"
    )


def sample_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows that :func:`get_sampling_decisions` marks as sampled."""
    return (
        _with_sampling_decisions(documents, mixture)
        .filter("sampled")
        .select("document.*")
    )


def mixture_report(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the ``available``, ``target`` and ``expected`` token counts per ``margin`` and ``value``."""
    cells = _calibrate_cells(_assign_cells(documents, mixture), mixture).rows
    reports = (
        cells.groupBy(lit(name).alias("margin"), col("cell")[name].alias("value")).agg(
            F.sum("tokens").alias("available"),
            F.max(col("targets")[name]).alias("target"),
            F.sum(col("tokens") * col("probability")).alias("expected"),
        )
        for name in mixture.margins
    )
    return reduce(DataFrame.unionByName, reports)


def _with_sampling_decisions(documents: DataFrame, mixture: Mixture) -> DataFrame:
    classified = _assign_cells(documents, mixture)
    cells = _calibrate_cells(classified, mixture)
    probabilities = cells.bounding(cells.rows.select("cell", "probability"))
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    draw = deterministic_uniform(lit(mixture.seed), "document.doc_id", "document.text")
    joined = lookup_join(classified, probabilities, ["cell"], "left").withColumn(
        "probability", probability
    )
    return joined.withColumn("sampled", draw < col("probability"))


def _assign_cells(documents: DataFrame, mixture: Mixture) -> DataFrame:
    def to_class_label(value: Column | str) -> Column:
        return (col(value) if isinstance(value, str) else value).cast("string")

    cell = struct(
        *(
            to_class_label(margin.value).alias(name)
            for name, margin in mixture.margins.items()
        )
    )
    tokens = (
        size(split_words(text_or_empty("text")))
        if mixture.tokens is None
        else mixture.tokens
    )
    n_tokens = greatest(tokens.cast("long"), lit(0))
    return documents.select(
        struct("*").alias("document"), cell.alias("cell"), n_tokens.alias("n_tokens")
    )


def _calibrate_cells(classified: DataFrame, mixture: Mixture) -> MaterializedResult:
    """Fit sampling rates and return each ``cell`` with its ``tokens``, class ``targets`` and ``probability``."""
    cell_totals = classified.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
    materialized = materialize_with_metrics(
        cell_totals.filter(col("tokens") > 0), "cells", tokens=F.sum("tokens")
    )
    budget = (materialized.totals["tokens"] or 0) * mixture.token_share
    cells = _with_targets(materialized, mixture.margins, budget).withColumn(
        "rate", lit(float(mixture.token_share))
    )

    probability = least("rate", lit(1.0))
    weight = col("tokens") * probability
    with rolling_checkpoint(classified.sparkSession, "raking") as checkpoint:
        for _ in range(mixture.max_sweeps):
            cells = cells.withColumn("before", weight)
            for name in mixture.margins:
                cells = _with_class_sum(cells, materialized.count, name, weight)
                factor = coalesce(try_divide(col("targets")[name], "sum"), lit(0.0))
                cells = cells.withColumn(
                    "rate", least(col("rate") * factor, lit(_MAX_RATE))
                )
            sweep_result = write_with_metrics(
                cells, checkpoint, moved=F.sum(F.abs(weight - col("before")))
            )
            cells = sweep_result.rows
            if (sweep_result.totals["moved"] or 0) <= mixture.tolerance * budget:
                break
        else:
            warnings.warn(
                f"The mixture had not settled after {mixture.max_sweeps} sweeps",
                stacklevel=2,
            )
        return materialize_with_metrics(
            cells.select("cell", "tokens", "targets", probability.alias("probability")),
            "mixture",
        )


def _with_targets(
    materialized: MaterializedResult, margins: Mapping[str, Margin], budget: float
) -> DataFrame:
    """Add ``targets``, the target token count of the cell's class per margin. Classes without tokens are ignored."""
    cells, totals = materialized.rows, {}
    for index, (name, margin) in enumerate(margins.items()):
        weight = _class_weight(margin, col("cell")[name], col("sum"))
        # Prorate each class's weight across its cells so that the total counts it only once.
        weight_columns = {
            f"weight_{index}": weight,
            f"part_{index}": weight * col("tokens") / col("sum"),
        }
        cells = _with_class_sum(
            cells, materialized.count, name, col("tokens")
        ).withColumns(weight_columns)
        totals[f"weight_{index}"] = F.sum(f"part_{index}")
    weighted = materialize_with_metrics(cells, "weighted-cells", **totals)
    targets = (
        col(weight) * (budget / (weighted.totals[weight] or math.inf))
        for weight in totals
    )
    return weighted.rows.select(
        "cell", "tokens", struct(*map(Column.alias, targets, margins)).alias("targets")
    )


def _class_weight(margin: Margin, value: Column, tokens: Column) -> Column:
    if margin.weights is None:
        return F.pow(tokens, float(margin.exponent))
    weights_by_class = {
        key: float(weight) for key, weight in margin.weights.items() if key is not None
    }
    class_weight = coalesce(
        try_element_at(complex_literal(weights_by_class, "map<string, double>"), value),
        lit(0.0),
    )
    return when(value.isNull(), float(margin.weights.get(None, 0))).otherwise(
        class_weight
    )


def _with_class_sum(
    cells: DataFrame, cell_count: int, name: str, value: Column
) -> DataFrame:
    """Set ``sum`` to the total of ``value`` over the cells in the same class of the margin ``name``."""
    if cell_count <= _CELLS_PER_TASK:
        return cells.coalesce(1).withColumn(
            "sum", F.sum(value).over(Window.partitionBy(col("cell")[name]))
        )
    # Wrap the join key in a struct to make the join null-safe.
    keyed = materialize(
        cells.drop("sum").withColumn("class", struct(col("cell")[name].alias("value"))),
        "cells",
    )
    return lookup_join(
        keyed, keyed.groupBy("class").agg(F.sum(value).alias("sum")), ["class"]
    ).drop("class")
