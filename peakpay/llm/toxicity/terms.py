"""Term extraction. A term is a lowercased word with surrounding punctuation stripped, or a stem ending in ``*``."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from peakpay.llm.batches import WordBatch, splitmix64, segment_sums, segment_offsets

STEM_MARKER = "*"

_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION = string.punctuation + "«»¡¿–—‘’“”„…"
_FAMILY_WORDS = 4


class TermBatch:
    """Normalized words and stems extracted from a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self._words = WordBatch.of(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(self._words.distinct.cast(pa.string())), _PUNCTUATION
        )
        lengths = pc.utf8_length(normalized)
        self._forms = [pc.if_else(pc.greater(lengths, 0), normalized, None)]
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(normalized, 0, length), STEM_MARKER, ""
            )
            self._forms.append(
                pc.if_else(pc.greater_equal(lengths, length), stems, None)
            )

    @property
    def word_counts(self) -> np.ndarray:
        return self._words.counts

    def distinct(self) -> pa.Array:
        return pa.concat_arrays(self._forms).drop_null().unique()

    def find(
        self, vocabulary: pa.Array | Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching word's text index and the vocabulary index of each of its forms (-1 if absent)."""
        vocabulary = pa.array(vocabulary, pa.string())
        term_ids = np.column_stack(
            [
                pc.index_in(form, vocabulary).fill_null(-1).to_numpy()
                for form in self._forms
            ]
        )
        positions = np.flatnonzero((term_ids >= 0).any(axis=1)[self._words.codes])
        return (
            np.searchsorted(np.cumsum(self.word_counts), positions, "right"),
            term_ids[self._words.codes[positions]],
        )

    def count(
        self, vocabulary: pa.Array | Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse document-term matrix (rows, terms, counts) and the number of matching words per text."""
        row_ids, term_ids = self.find(vocabulary)
        packed_keys, counts = np.unique(
            (row_ids[:, None] << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        return (
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            counts,
            np.bincount(row_ids, minlength=len(self.texts)),
        )

    def families(self) -> np.ndarray:
        """Return one MinHash of each text's word shingles. Exact duplicates share it; near-duplicates usually do."""
        words, counts = self._words, self.word_counts
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()),
            np.uint64,
        )
        hashes = hashes[words.codes]
        offsets = segment_offsets(counts)
        shingles = hashes
        for lag in range(1, _FAMILY_WORDS):
            shingles = splitmix64(shingles) + np.roll(hashes, lag)
        shingles[
            np.arange(len(shingles)) - np.repeat(offsets, counts) < _FAMILY_WORDS - 1
        ] = np.iinfo(np.uint64).max
        signatures = segment_sums(hashes, counts)
        has_shingles = counts >= _FAMILY_WORDS
        signatures[has_shingles] = np.minimum.reduceat(shingles, offsets[has_shingles])
        return signatures.view(np.int64)
