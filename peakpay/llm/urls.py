"""URL filtering by explicit rules, falling back to a per-host tree of path templates.

The tree generalizes from a few labelled URLs. Variable segments become wildcards, sibling branches with similar
labels are merged, and a template is rejected if its smoothed fraction of unwanted URLs is high. URLs are
pre-aggregated by path shape before any shuffle, and nodes are stored as rows, so a very large host is distributed
across partitions like any other data.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    format_string,
    get,
    lit,
    log2,
    lower,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from peakpay.functions.constants import complex_literal
from peakpay.llm.expressions import text_or_empty
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

#: Keywords that flag a URL as gambling, pornography, drug sales, advertising or link farming.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_WILDCARD = "*"
_URL_PARTS = "://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_unwanted")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class TreeSettings:
    #: If a node has at least this many children, those with under ``min_literal_share`` of its URLs become wildcards.
    min_variants: int = 16
    min_literal_share: float = 0.125
    #: A branch is similar to a group if its unwanted rate is within this many standard errors of the pooled rate.
    max_deviation: float = 2.0
    #: Purity is smoothed with ``prior_labels`` pseudo-counts per template, of which this fraction is unwanted.
    prior_purity: float = 0.5
    prior_labels: float = 2.0
    #: Templates at or above this purity are rejected. With the other defaults, that takes three unanimous labels.
    reject_purity: float = 0.8

    def __post_init__(self):
        if (self.min_variants - 2) * self.min_literal_share <= 1:
            raise ValueError(
                "A node must be left with fewer than min_variants children once its variable ones are one"
            )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted: Column | None = None,
    spam_words: Sequence[str] = SPAM_WORDS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row's ``url`` and return ``page_id, host, path, rule, verdict, template, purity``.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. ``rule`` is the host and path of the longest matching rule, with block
    rules winning ties. If no rule matches, it is null and the ``purity`` of the URL's ``template`` sets the verdict.

    A URL's label is the boolean column ``unwanted``, if provided and not null. It falls back to the matching rule's
    verdict, then to unwanted if the host or path contains one of ``spam_words``. All other URLs are unlabelled, and
    a template with no labels is allowed. Every row is counted, including duplicates.
    """
    url = text_or_empty("url")
    letters = "abcdefghijklmnopqrstuvwxyz"
    urls = pages.select(
        "page_id",
        translate(regexp_extract(url, _URL_PARTS, 1), letters.upper(), letters).alias(
            "host"
        ),
        regexp_extract(url, _URL_PARTS, 2).alias("path"),
        lit(unwanted).cast("boolean").alias("given"),
    ).withColumns(
        {"rule": _match_longest_rule(rules), "shape": _mask_path_variables(col("path"))}
    )

    spam_pattern = (
        rf"(?<![a-z])(?:{'|'.join(map(re.escape, spam_words)) or '(?!)'})(?![a-z])"
    )
    is_spam = when(lower(concat("host", "path")).rlike(spam_pattern), True)
    label = coalesce("given", col("rule.verdict") == BLOCK, is_spam)
    counts = count("*"), count(label), count_if(label)
    shapes = urls.groupBy("host", "shape").agg(
        *map(Column.alias, counts, _COUNT_COLUMNS)
    )

    scored = lookup_join(urls, _infer_templates(shapes, settings), ["host", "shape"])
    template_verdict = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    rule = concat("rule.host", "rule.path")
    verdict = coalesce("rule.verdict", template_verdict)
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return in_domain & col("path").startswith(rule["path"])

    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_array = complex_literal(
        list(map(vars, ordered)),
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return get(F.filter(rule_array, matches_url), 0)


def _mask_path_variables(path: Column) -> Column:
    """Replace hexadecimal IDs and numbers in the path with wildcards."""
    hex_id_pattern = (
        r"(?i)(?<![a-z0-9-])(?=[a-f-]*+[0-9])[0-9a-f][0-9a-f-]{7,}+(?![a-z])"
    )
    return regexp_replace(path, f"{hex_id_pattern}|[0-9]+", _WILDCARD)


def _infer_templates(shapes: DataFrame, settings: TreeSettings) -> MaterializedResult:
    """Map each ``host`` and ``shape`` to its ``template`` and that template's ``purity``."""
    paths = materialize(shapes.withColumn("segments", split("shape", "/")), "paths")
    # A wildcard merges the subtrees of the segments it replaces, which can reveal variable segments at deeper levels.
    while (
        high_fanout_nodes := materialize_with_metrics(
            _find_high_fanout_nodes(paths, settings), "wide-nodes"
        )
    ).count:
        paths = materialize(
            _replace_segments(
                paths, _find_variable_branches(paths, high_fanout_nodes, settings)
            ),
            "paths",
        )
    paths = _replace_segments(paths, _find_similar_branches(paths, settings))
    paths = materialize_with_metrics(
        paths.withColumn("template", array_join("segments", "/")).drop("segments"),
        "templates",
    )

    prior = settings.prior_purity * settings.prior_labels
    purity = (F.sum("n_unwanted") + prior) / (
        F.sum("n_labelled") + settings.prior_labels
    )
    purities = paths.bounding(
        paths.rows.groupBy("host", "template").agg(purity.alias("purity"))
    )
    return paths.bounding(
        lookup_join(paths.rows.drop(*_COUNT_COLUMNS), purities, ["host", "template"])
    )


def _explode_segments(paths: DataFrame) -> DataFrame:
    """Return one row per path ``segment``, with its ``depth`` and ``parent``, a hash of the host and path prefix."""

    def prefix_xor_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: x.bitwiseXOR(coalesce(get(acc, i - stride), lit(0)))
        )

    # Prefix scan: each pass doubles the stride, so even the very long paths of a crawler trap need few passes.
    depth = size("segments")
    strides = transform(
        sequence(lit(0), floor(log2(depth))),
        lambda exponent: F.pow(2, exponent).cast("int"),
    )
    hashes = concat(
        array(xxhash64("host")),
        transform("segments", lambda segment, i: xxhash64(i, segment)),
    )
    parent_hashes = aggregate(strides, F.slice(hashes, 1, depth), prefix_xor_step)
    edges = paths.select(
        _path_key(), *_COUNT_COLUMNS, "segments", parent_hashes.alias("parents")
    )
    edges = edges.select(
        "key", *_COUNT_COLUMNS, posexplode(arrays_zip("parents", "segments"))
    )
    return edges.select("key", *_COUNT_COLUMNS, "pos", "col.*").toDF(
        "key", *_COUNT_COLUMNS, "depth", "parent", "segment"
    )


def _aggregate_branches(paths: DataFrame) -> DataFrame:
    """Return one row per tree edge, with the URL counts of its subtree."""
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return _explode_segments(paths).groupBy("parent", "segment").agg(*sums)


def _replace_segments(paths: DataFrame, replacements: DataFrame) -> DataFrame:
    matched = lookup_join(
        _explode_segments(paths),
        materialize_with_metrics(replacements, "replacements"),
        ["parent", "segment"],
    )
    changes = matched.groupBy("key").agg(
        map_from_entries(collect_list(struct("depth", "new"))).alias("changes")
    )
    segments = transform(
        "segments",
        lambda segment, depth: coalesce(try_element_at("changes", depth), segment),
    )
    joined = paths.select("*", _path_key()).join(changes, "key", "left")
    return joined.withColumn("segments", segments).drop("key", "changes")


def _path_key() -> Column:
    return md5(concat("host", "shape")).alias("key")


def _find_high_fanout_nodes(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    nodes = (
        _aggregate_branches(paths)
        .groupBy("parent")
        .agg(F.sum("n_urls").alias("total"), count("*").alias("children"))
    )
    return nodes.filter(col("children") >= settings.min_variants)


def _find_variable_branches(
    paths: DataFrame, high_fanout_nodes: MaterializedResult, settings: TreeSettings
) -> DataFrame:
    """Return the rare children of ``high_fanout_nodes``, such as names and slugs, with ``new`` set to the wildcard."""
    is_rare = col("n_urls") < settings.min_literal_share * col("total")
    rare = lookup_join(
        _aggregate_branches(paths), high_fanout_nodes, ["parent"]
    ).filter(is_rare & (col("segment") != ""))
    return rare.select("parent", "segment", lit(_WILDCARD).alias("new"))


def _find_similar_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return labelled siblings with similar unwanted rates, with a shared ``new`` segment such as ``{es|fr}``.

    To avoid pairwise tests, each branch is classified as above, below or consistent with the pooled rate of all
    siblings. It is then merged with the others in its class if it is consistent with their pooled rate. No
    high-fanout nodes remain at this point, so each window partition has fewer than ``min_variants`` rows.
    """

    def get_deviation_sign(window: WindowSpec) -> Column:
        pooled_rate = F.sum("n_unwanted").over(window) / F.sum("n_labelled").over(
            window
        )
        residual = col("n_unwanted") - col("n_labelled") * pooled_rate
        std_error = sqrt(col("n_labelled") * pooled_rate * (1 - pooled_rate))
        return (
            when(F.abs(residual) > settings.max_deviation * std_error, signum(residual))
            .otherwise(0)
            .cast("int")
        )

    sibling_window = Window.partitionBy("parent")
    same_sign_window = Window.partitionBy("parent", "leaning")
    return (
        _aggregate_branches(paths)
        .filter(col("n_labelled") > 0)
        .withColumn("leaning", get_deviation_sign(sibling_window))
        .withColumn("is_typical", get_deviation_sign(same_sign_window) == 0)
        .filter("is_typical")
        .withColumn(
            "merged", sort_array(collect_list("segment").over(same_sign_window))
        )
        .filter(size("merged") > 1)
        .select(
            "parent",
            "segment",
            format_string("{%s}", array_join("merged", "|")).alias("new"),
        )
    )
