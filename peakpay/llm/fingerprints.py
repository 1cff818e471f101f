"""Fingerprints for finding the paragraphs that differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the 64-bit digests of a
text's distinct paragraphs. Each digest is hashed to one cell in each of three rows. A cell stores the count of its
digests, their XOR and the XOR of their checksums. Subtracting two tables cancels shared digests, regardless of text
length. The difference is decoded by peeling: a digest is recovered from a pure cell (one with a single digest) and
removed from its other cells, which may then become pure.

A paragraph is a non-blank line. Order and duplicates are ignored, and null text is treated as empty. Only non-empty
cells are stored. All logic uses native column expressions, with no shuffles or Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from peakpay.functions.constants import complex_literal
from peakpay.llm.expressions import (
    array_sum,
    let,
    split_paragraphs,
    array_indices,
    text_or_empty,
)

#: Cells per IBLT row, enough to recover up to about 30 differing paragraphs.
DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
#: The last retry uses over a billion cells per row, which exceeds the maximum paragraph count of a text.
_MAX_RETRIES = 15
_CHANGES_TYPE = "array<struct<digest: long, count: int>>"


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a text's IBLT to a string of bounded length. Equal texts have equal fingerprints."""
    return _serialize_table(_table(paragraph_digests(text), width), width)


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct ``xxhash64`` digests that identify a text's paragraphs in comparisons."""
    return array_distinct(
        transform(
            split_paragraphs(text_or_empty(text)), lambda paragraph: xxhash64(paragraph)
        )
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two serialized fingerprints without the source texts.

    Return a struct of the sorted ``removed`` and ``added`` digests and ``likeness``, the exact Jaccard similarity
    of the paragraph sets (1 if both are empty). The result is null if either fingerprint is null, their widths
    differ, or the difference is too large to decode at that width.
    """
    old_width, new_width = (
        substring_index(serialized, "|", 1).cast("long") for serialized in (old, new)
    )

    def compare(old_table: Column) -> Column:
        old_size = array_sum(old_table["count"]) / _NUM_HASHES
        return _summarize_changes(
            _decode_difference(
                _subtract_tables(old_table, _deserialize_table(new)), old_width
            ),
            old_size,
        )

    return when(old_width == new_width, let(_deserialize_table(old), compare))


def compare_versions(
    df: DataFrame, base_col: str, other_cols: Sequence[str], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare the text in ``base_col`` with the text in each of ``other_cols``.

    ``base_col`` is replaced by its fingerprint. Each of ``other_cols`` becomes a struct of its ``fingerprint`` and
    the fields of :func:`compare_fingerprints`. Whenever peeling fails, both tables are rebuilt at four times the
    width, so every row gets an exact result. The remaining columns are unchanged.
    """

    def build_sketch(digests: Column) -> Column:
        return struct(digests.alias("digests"), _table(digests, width).alias("table"))

    def compare_sketches(old: Column, new: Column) -> Column:
        def try_decode(changes: Column, trial_width: Column) -> Column:
            def get_table(version: Column) -> Column:
                return when(trial_width == width, version["table"]).otherwise(
                    _table(version["digests"], trial_width)
                )

            difference = let(
                transform(array(old, new), get_table),
                lambda tables: _subtract_tables(tables[0], tables[1]),
            )
            may_fit = (
                F.abs(size(old["digests"]) - size(new["digests"]))
                < _NUM_HASHES * trial_width
            )
            return coalesce(
                changes, when(may_fit, _decode_difference(difference, trial_width))
            )

        widths = complex_literal(
            [width * _GROWTH_FACTOR**retry for retry in range(_MAX_RETRIES + 1)],
            "array<long>",
        )
        summary = _summarize_changes(
            aggregate(widths, lit(None).cast(_CHANGES_TYPE), try_decode),
            size(old["digests"]),
        )
        return let(
            summary,
            lambda result: result.withField(
                "fingerprint", _serialize_table(new["table"], width)
            ),
        )

    def build_results(versions: Column) -> Column:
        comparisons = transform(
            F.slice(versions, 2, len(other_cols)),
            lambda other: compare_sketches(versions[0], other),
        )
        return struct(
            _serialize_table(versions[0]["table"], width).alias("own"),
            comparisons.alias("others"),
        )

    versions = transform(
        array(base_col, *other_cols),
        lambda text: let(paragraph_digests(text), build_sketch),
    )
    df = df.withColumn(base_col, let(versions, build_results))
    comparison_cols = {
        name: df[base_col]["others"][index] for index, name in enumerate(other_cols)
    }
    return df.withColumns({base_col: df[base_col]["own"], **comparison_cols})


def _cell_struct(
    position: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        position.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _digest_entries(digest: Column, count: Column, width: Column | int) -> Column:
    """Return the cell entries for inserting a digest with the given ``count``, one per hash function."""
    positions = (
        pmod(xxhash64(digest, lit(row)), lit(width)) * _NUM_HASHES + row
        for row in range(_NUM_HASHES)
    )
    return array(
        *(
            _cell_struct(position, count, digest, xxhash64(digest))
            for position in positions
        )
    )


def _table(digests: Column, width: Column | int) -> Column:
    return _sum_by_cell(
        flatten(
            transform(digests, lambda digest: _digest_entries(digest, lit(1), width))
        )
    )


def _subtract_tables(table: Column, other: Column) -> Column:
    negated = transform(
        other,
        lambda cell: _cell_struct(
            cell["place"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    return _sum_by_cell(concat(table, negated))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop cells that cancel out. Sorting keeps the cost near linear at any width."""

    def add_entries(left: Column, right: Column) -> Column:
        xor_fields = (
            left[field].bitwiseXOR(right[field]) for field in ("digest", "checksum")
        )
        return _cell_struct(left["place"], left["count"] + right["count"], *xor_fields)

    def aggregate_cells(sorted_entries: Column) -> Column:
        def sum_range(start: Column, end: Column) -> Column:
            remaining_indices = sequence(start + 1, end - 1)
            summed = aggregate(
                remaining_indices,
                sorted_entries[start],
                lambda acc, index: add_entries(acc, sorted_entries[index]),
            )
            return when(end == start + 1, sorted_entries[start]).otherwise(summed)

        def sum_groups(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: sum_range(
                    start, coalesce(get(starts, i + 1), size(sorted_entries))
                ),
            )

        def is_group_start(index: Column) -> Column:
            return ~get(sorted_entries, index - 1)["place"].eqNullSafe(
                sorted_entries[index]["place"]
            )

        return let(F.filter(array_indices(sorted_entries), is_group_start), sum_groups)

    return F.filter(
        let(sort_array(entries), aggregate_cells),
        lambda cell: (cell["count"] != 0) | (cell["checksum"] != 0),
    )


def _decode_difference(difference: Column, width: Column) -> Column:
    """Decode an IBLT difference into digests with a ``count`` of 1 or -1. Return null if decoding is incomplete."""

    def build_state(table: Column, recovered: Column) -> Column:
        def is_pure(cell: Column) -> Column:
            return (F.abs(cell["count"]) == 1) & (
                cell["checksum"] == xxhash64(cell["digest"])
            )

        def to_change(cell: Column) -> Column:
            return struct(cell["digest"].alias("digest"), cell["count"].alias("count"))

        def deduplicate(sorted_changes: Column) -> Column:
            return F.filter(
                sorted_changes,
                lambda change, index: ~get(sorted_changes, index - 1).eqNullSafe(
                    change
                ),
            )

        def with_peelable_changes(cells: Column) -> Column:
            peelable = let(
                sort_array(transform(F.filter(cells, is_pure), to_change)), deduplicate
            )
            return struct(
                cells.alias("table"),
                peelable.alias("exposed"),
                recovered.alias("found"),
            )

        return let(table, with_peelable_changes)

    def peel(state: Column, _: Column) -> Column:
        removals = transform(
            state["exposed"],
            lambda change: _digest_entries(change["digest"], -change["count"], width),
        )
        next_state = build_state(
            _sum_by_cell(concat(state["table"], flatten(removals))),
            concat(state["found"], state["exposed"]),
        )
        return when(size(state["exposed"]) == 0, state).otherwise(next_state)

    def finish(state: Column) -> Column:
        return when(size(state["table"]) == 0, state["found"])

    initial_state = build_state(difference, array().cast(_CHANGES_TYPE))
    # Each iteration either empties a cell or is a no-op, so one iteration per cell is always enough.
    return let(
        initial_state, lambda state: aggregate(state["table"], state, peel, finish)
    )


def _summarize_changes(changes: Column, old_size: Column) -> Column:
    def build_summary(sorted_changes: Column) -> Column:
        removed = F.filter(sorted_changes, lambda change: change["count"] > 0)["digest"]
        added = F.filter(sorted_changes, lambda change: change["count"] < 0)["digest"]
        similarity = when(size(sorted_changes) == 0, 1.0).otherwise(
            (old_size - size(removed)) / (old_size + size(added))
        )
        fields = (
            removed.alias("removed"),
            added.alias("added"),
            similarity.alias("likeness"),
        )
        return when(sorted_changes.isNotNull(), struct(*fields))

    return let(sort_array(changes), build_summary)


def _serialize_table(table: Column, width: int) -> Column:
    """Serialize a table as ``width|place:count:digest:checksum,...``, with digest and checksum in hexadecimal."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":",
            cell["place"],
            cell["count"],
            F.hex(cell["digest"]),
            F.hex(cell["checksum"]),
        )

    return concat(lit(f"{width}|"), array_join(transform(table, serialize_cell), ","))


def _deserialize_table(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        signed_hashes = (conv(fields[index], 16, -10).cast("long") for index in (2, 3))
        return _cell_struct(
            fields[0].cast("long"), fields[1].cast("int"), *signed_hashes
        )

    cells = array_remove(split(substring_index(serialized, "|", -1), ","), "")
    return transform(cells, lambda cell: let(split(cell, ":"), parse_cell))
