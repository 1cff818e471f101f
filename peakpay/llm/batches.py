"""Utilities for processing Arrow batches of text within a task, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from peakpay.llm.expressions import text_or_empty

_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_ROWS = 8192


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words for a batch of texts. Compute once per word in ``distinct``, then index by ``codes``."""

    distinct: pa.Array
    #: Index into ``distinct`` for each word occurrence, in order across all texts.
    codes: np.ndarray
    #: Word count per text.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a batch by splitting each text on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Self:
        """Build a batch from one word list per text, dropping empty strings."""
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        counts = segment_sums(
            non_empty.astype(np.int64), word_lists.value_lengths().to_numpy()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def sanitize_text(column: Column | str) -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def map_texts(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` in an Arrow UDF to chunks from :func:`slice_by_size`, returning one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk])
                for chunk in slice_by_size(pc.binary_length(texts).to_numpy())
            ]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(column))


def slice_by_size(row_sizes: np.ndarray) -> list[slice]:
    """Split rows into contiguous slices by byte size to bound task memory. An oversized row is never split."""
    slice_ids = (
        np.cumsum(np.maximum(row_sizes, _SLICE_BYTES // _SLICE_ROWS), dtype=np.int64)
        // _SLICE_BYTES
    )
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(row_sizes)])
    ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer ``keys`` so that no group spans batches. Yield each batch and its group sizes."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        key_columns = [batch[key].to_numpy() for key in keys]
        group_ends = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
            )
            + 1
        )
        pending = [batch[group_ends.max(initial=0) :]]
        if len(group_ends):
            yield batch[: group_ends[-1]], np.diff(group_ends, prepend=0)
    for batch in pending:
        yield batch, np.array([len(batch)])


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each segment."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, segment_offsets(lengths)[non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
