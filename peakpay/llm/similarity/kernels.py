"""Per-task kernels for the similarity join: shingling, sketching and comparisons within size-bounded groups."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from peakpay.llm.batches import (
    WordBatch,
    to_list_array,
    concat_ranges,
    splitmix64,
    segment_sums,
    segment_offsets,
    rebatch_by_group,
)
from peakpay.llm.similarity.settings import JoinSettings

TOKEN_BYTES = 2
#: Number of sketch tokens whose least significant bit is packed into ``parity``.
PARITY_BITS = 48
SKETCH_TYPE = "struct<digest: binary, sketch: binary, parity: long>"

_PRODUCT_COLUMNS = 2048


def sketch_texts(texts: pa.Array, settings: JoinSettings) -> pa.Array:
    """Return each text's 128-bit shingle ``digest``, MinHash ``sketch`` and sketch ``parity`` bits."""
    shingles, counts = _hash_shingles(texts, settings.shingle_words)
    starts = segment_offsets(counts)
    low_bits = shingles.astype(np.uint32)
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=settings.sketch_size, dtype=np.uint32
        )
        | 1
    )
    tokens = np.column_stack(
        [np.minimum.reduceat(low_bits * m, starts) for m in multipliers]
    ).astype(np.uint16)
    bits = np.arange(PARITY_BITS)
    columns = {
        "digest": [
            xxhash.xxh3_128_digest(segment)
            for segment in np.split(shingles, starts[1:])
        ],
        "sketch": [row.tobytes() for row in tokens],
        "parity": (tokens[:, bits % settings.sketch_size] & 1) @ (1 << bits),
    }
    return pa.record_batch(columns).to_struct_array()


def shingle_sets(texts: pa.Array, settings: JoinSettings) -> pa.Array:
    """Return the distinct 64-bit shingle hashes of each text."""
    shingles, counts = _hash_shingles(texts, settings.shingle_words)
    starts = segment_offsets(counts)
    for segment in np.split(shingles, starts[1:]):
        segment.sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[starts] = True
    return to_list_array(
        shingles[is_first].view(np.int64),
        segment_sums(is_first.astype(np.int64), counts),
    )


def screen_buckets(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """Compare all sketches within each bucket and yield a spanning forest of the similar pairs.

    Each iteration compares every row with the one ``lag`` positions later, vectorized across all buckets in a batch.
    """
    min_shared = settings.min_shared_tokens
    for batch, sizes in rebatch_by_group(batches, ["path"]):
        tokens = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint16
        ).reshape(len(batch), -1)
        rows = np.arange(len(batch))
        root = np.arange(len(batch))
        n_following = np.repeat(np.cumsum(sizes), sizes) - rows - 1
        for lag in range(1, sizes.max()):
            rows = rows[n_following[rows] >= lag]
            unmerged = rows[root[rows] != root[rows + lag]]
            similar = unmerged[
                np.count_nonzero(tokens[unmerged] == tokens[unmerged + lag], axis=1)
                >= min_shared
            ]
            root = _union_roots(root, similar, similar + lag)
        nodes = batch["node"].to_numpy()
        is_child = nodes[root] != nodes
        yield pa.record_batch(
            {"source": nodes[root][is_child], "target": nodes[is_child]}
        )


def compare_tiles(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """Compare the two blocks of each tile using exact Jaccard similarity.

    Yield one row per matched ``node``, with the number of documents it matches in the tile and the ``root`` of
    its connected component within the tile.
    """
    for batch, sizes in rebatch_by_group(batches, ["group", "low", "high"]):
        node, copies, size, block, low, high = (
            batch[name].to_numpy()
            for name in ("node", "copies", "size", "block", "low", "high")
        )
        bounds = batch["offset"].offsets.to_numpy()
        values = batch["offset"].values.to_numpy()
        lengths = np.diff(bounds)
        n_links = np.zeros_like(node)
        root = node.copy()
        for start, stop in pairwise([0, *np.cumsum(sizes)]):
            tile = slice(start, stop)
            overlaps = _pairwise_intersection_sizes(
                values[bounds[start] : bounds[stop]], lengths[tile]
            )
            matches = settings.allows(
                lengths[tile, None] + lengths[tile] - 2 * overlaps,
                size[tile, None] + size[tile],
            )
            side = node[tile] if low[start] == high[start] else block[tile]
            matches &= side[:, None] != side
            n_links[tile] = matches @ copies[tile]
            root[tile] = node[tile][
                _union_roots(np.arange(stop - start), *np.nonzero(np.triu(matches)))
            ]
        yield pa.record_batch({"node": node, "root": root, "n_links": n_links}).filter(
            n_links > 0
        )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all word n-gram hashes and their count per text. Short texts are padded to one n-gram."""
    words = WordBatch.of(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    padded_counts = np.maximum(words.counts, width)
    starts = segment_offsets(padded_counts)
    total = padded_counts.sum()
    padded = np.zeros(total + width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = hashes[words.codes]
    weights = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    window_hashes = sum(
        padded[position : total + position] * weight
        for position, weight in enumerate(weights)
    )
    counts = padded_counts - width + 1
    return splitmix64(window_hashes[concat_ranges(starts, counts)]), counts


def _pairwise_intersection_sizes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes for the sets concatenated in ``values``. Ignore the diagonal."""
    _, first_index, inverse, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    rows = np.repeat(np.arange(len(lengths)), lengths)[is_shared]
    # Index values by first occurrence so each matrix product involves only the few sets that use its columns.
    columns = np.unique(first_index[inverse[is_shared]], return_inverse=True)[1]
    order = np.argsort(columns)
    overlaps = np.zeros((len(lengths), len(lengths)), np.int64)
    for chunk in np.split(
        order, np.flatnonzero(np.diff(columns[order] // _PRODUCT_COLUMNS)) + 1
    ):
        set_indices, row = np.unique(rows[chunk], return_inverse=True)
        column = columns[chunk] % _PRODUCT_COLUMNS
        matrix = np.zeros((len(set_indices), column.max(initial=0) + 1), np.float32)
        matrix[row, column] = 1
        overlaps[np.ix_(set_indices, set_indices)] += (matrix @ matrix.T).astype(
            np.int64
        )
    return overlaps


def _union_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge ``left`` and ``right`` pairs by union-find. Each row's ``root`` is the smallest index in its component."""
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root
