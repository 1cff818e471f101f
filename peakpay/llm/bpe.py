"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary in the ``tokenizer.json`` format.

Words are deduplicated per batch and encoded once. Their symbols are stored in one flat array, and each iteration
merges the lowest-ranked pair of every word in a vectorized step. Words are first split at boundaries that no merge
can cross, so a very long word needs no more iterations than its longest segment. No shuffle is required.
"""

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from peakpay.llm.batches import (
    WordBatch,
    to_list_array,
    concat_ranges,
    segment_sums,
    slice_by_size,
    segment_offsets,
    sanitize_text,
)

_NO_MERGE = np.iinfo(np.int32).max
_UNRANKED = -1
#: Approximate size of a token in bytes, counting both its id and its text.
_TOKEN_BYTES = 12
#: The boundary table is indexed by symbol id modulo this value. A collision only causes a missed split.
_BOUNDARY_SYMBOLS = 512

#: The word-splitting pattern of the format's ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The normalizer for end-of-word vocabularies: apply NFC, collapse whitespace and lowercase.
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


@dataclass(frozen=True)
class MergeTable:
    """The ranked merge rules of a vocabulary, indexed for binary search."""

    #: Sorted keys of all mergeable pairs, followed by a sentinel larger than any pair key.
    keys: np.ndarray
    #: The merge rank for each key.
    ranks: np.ndarray
    #: The merged symbol for each rank.
    products: np.ndarray
    #: For each pair of base symbols, whether any merge can cross the boundary between them.
    seams: np.ndarray

    @classmethod
    def of(cls, merges: np.ndarray) -> Self:
        """Build the table from ``(left, right, merged)`` rows in rank order."""
        left, right, merged_ids = merges.T
        ranks = np.arange(len(merges), dtype=np.int32)
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merged_ids, ranks)
        # This ordering is required for merging all occurrences of a pair at once to match sequential merging.
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(
                "Every merge must rank after those that make its two parts"
            )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        ranks = np.append(ranks[order], _NO_MERGE)
        return cls(keys, ranks, merged_ids, _build_boundary_table(merges))

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words concatenated in ``symbols``. Return the tokens and the token count per word."""
        is_segment_start = ~self.seams[
            np.roll(symbols, 1) % _BOUNDARY_SYMBOLS, symbols % _BOUNDARY_SYMBOLS
        ]
        is_segment_start[segment_offsets(lengths)[lengths > 0]] = True
        tokens, token_counts = self._merged(
            symbols, np.diff(np.flatnonzero(is_segment_start), append=len(symbols))
        )
        return tokens, segment_sums(
            token_counts, segment_sums(is_segment_start.astype(np.int64), lengths)
        )

    def _merged(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols = symbols.copy()
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = np.full(len(symbols), _UNRANKED, np.int32)
        finished_word_ids = [word_ids[:0]]
        finished_symbols = [symbols[:0]]
        while len(symbols):
            ends = np.flatnonzero(np.diff(word_ids, append=-1))
            ranks[ends] = _NO_MERGE
            unranked = np.flatnonzero(ranks == _UNRANKED)
            ranks[unranked] = self._ranks_of(symbols[unranked], symbols[unranked + 1])

            sizes = np.diff(ends, prepend=-1)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - sizes + 1), sizes)
            is_active = min_ranks != _NO_MERGE
            finished_word_ids.append(word_ids[~is_active])
            finished_symbols.append(symbols[~is_active])

            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self.products[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = _UNRANKED
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
        word_ids = np.concatenate(finished_word_ids)
        tokens = np.concatenate(finished_symbols)[np.argsort(word_ids, kind="stable")]
        return tokens, np.bincount(word_ids, minlength=len(lengths))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)


class Tokenizer:
    """A BPE tokenizer over bytes that supports byte-level and end-of-word vocabularies.

    Byte-level vocabularies preserve case and whitespace, so decoding is lossless. End-of-word vocabularies
    lowercase the text, drop whitespace and mark the last symbol of each word; decoding joins the tokens with spaces.
    In both, any occurrence of a special token's string is encoded as that token.
    """

    def __init__(self, path: str):
        """Load a ``tokenizer.json`` from the driver's local filesystem."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} does not hold a plain BPE model")
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = _PreTokenizer(config, self._special)

        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_symbols = np.array(
            [vocabulary[char] for char in alphabet], np.int32
        )
        self._last_symbols = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable.of(np.array(merges, np.int32).reshape(-1, 3))

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._separator = b" " if config["decoder"] is None else b""
        to_bytes = (
            str.encode
            if self._separator
            else lambda token: bytes(map(char_to_byte.get, token))
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocabulary.items()
            if token not in self._special
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = self._splitter.chunks(texts)
        words = WordBatch.of_lists(
            pa.array(
                map(self._splitter.words, chunks.distinct.to_pylist()),
                pa.list_(pa.string()),
            )
        )
        tokens, lengths = self._merges.apply(*self._symbols(words.distinct))
        for level in (words, chunks):
            tokens = tokens[
                concat_ranges(
                    segment_offsets(lengths)[level.codes], lengths[level.codes]
                )
            ]
            lengths = segment_sums(lengths[level.codes], level.counts)
        return to_list_array(tokens, lengths)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        is_known = (
            token_bytes.is_valid().to_numpy(zero_copy_only=False).astype(np.int32)
        )
        token_lists = to_list_array(
            token_bytes.drop_null(),
            segment_sums(is_known, ids.value_lengths().to_numpy()),
        )
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array((text.decode(errors="replace") for text in joined), pa.string())

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated base symbols of the words and the symbol count per word."""
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
        symbols = self._inner_symbols[data]
        starts = segment_offsets(lengths)
        symbols[starts + lengths - 1] = self._last_symbols[data[starts + lengths - 1]]
        special_idx = (
            pc.index_in(words, pa.array(list(self._special), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        symbols[starts[special_idx >= 0]] = np.array(list(self._special.values()))[
            special_idx[special_idx >= 0]
        ]
        lengths = np.where(special_idx >= 0, 1, lengths)
        return symbols[concat_ranges(starts, lengths)], lengths


class _PreTokenizer:
    """Splits text into independently encoded words using the configured normalizer and pre-tokenizer."""

    def __init__(self, config: dict, special_tokens: Iterable[str]):
        match config["normalizer"], config["pre_tokenizer"]:
            case None, {"type": "ByteLevel", "add_prefix_space": False}:
                self._folds, pattern = False, _BYTE_LEVEL_PATTERN
            case {"normalizers": steps}, {
                "pretokenizers": [
                    {"pattern": {"Regex": pattern}, "invert": True},
                    {"type": "ByteLevel"},
                ]
            } if (
                steps == _NORMALIZER_STEPS
            ):
                self._folds = True
            case _:
                raise ValueError(
                    "The vocabulary is neither of the byte-level nor of the word-end kind"
                )
        self._word = regex.compile(pattern)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, sorted(special_tokens, reverse=True))) or '(?!)'})"
        )
        steps = tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()
        self._fold_recent = tokenizers.normalizers.Sequence(
            list(steps) if self._folds else []
        )
        self._split_recent = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )

    def chunks(self, texts: pa.Array) -> WordBatch:
        """Split texts into chunks at word boundaries. If words include whitespace, each text is a single chunk."""
        return (
            WordBatch.of(texts)
            if self._folds
            else WordBatch.of_lists(to_list_array(texts, np.ones(len(texts), int)))
        )

    def words(self, chunk: str) -> list[str]:
        if self._folds and chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        result = []
        for index, part in enumerate(self._special.split(chunk)):
            result += [part] if index % 2 else self._plain_words(part)
        return result

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii() and "Cn" in map(unicodedata.ucd_3_2_0.category, text):
            # Unicode versions differ on newer characters, so defer to the reference tokenizers library.
            return [
                word
                for word, _ in self._split_recent.pre_tokenize_str(
                    self._fold_recent.normalize_str(text)
                )
            ]
        if self._folds:
            # Match per-character lowercasing, which never maps a capital sigma to its word-final form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._word.findall(text)


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full ``text``. Null text yields an empty list."""
    return _map_texts(
        documents, "token_ids array<int>", lambda texts: [tokenizer.encode(texts)]
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``token_ids``. A null list yields an empty string."""

    def estimate_sizes(ids: pa.Array) -> np.ndarray:
        return ids.value_lengths().to_numpy().astype(np.int64) * _TOKEN_BYTES

    df = encoded_df.select("doc_id", coalesce("token_ids", array()).cast("array<long>"))
    return _map_slices(
        df, "text string", estimate_sizes, lambda ids: [tokenizer.decode(ids)]
    )


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run :func:`encode` and add the ``decoded`` text in the same pass, showing each document as a model sees it."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return _map_texts(
        documents, "token_ids array<int>, decoded string", encode_and_decode
    )


def _map_texts(
    documents: DataFrame, result_schema: str, transform_fn: Callable
) -> DataFrame:
    df = documents.select("doc_id", sanitize_text("text"))
    return _map_slices(
        df,
        result_schema,
        lambda texts: pc.binary_length(texts).to_numpy(),
        transform_fn,
    )


def _map_slices(
    df: DataFrame, result_schema: str, size_fn: Callable, transform_fn: Callable
) -> DataFrame:
    """Transform the column after ``doc_id``, yielding one batch per slice because output is larger than input."""
    column_names = [
        "doc_id",
        *(column.split()[0] for column in result_schema.split(",")),
    ]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, values = batch.columns
            for row_slice in slice_by_size(size_fn(values)):
                yield pa.record_batch(
                    [doc_ids[row_slice], *transform_fn(values[row_slice])], column_names
                )

    return df.mapInArrow(
        process_partition, f"doc_id {df.dtypes[0][1]}, {result_schema}"
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_boundary_table(merges: np.ndarray) -> np.ndarray:
    can_merge = np.zeros((_BOUNDARY_SYMBOLS, _BOUNDARY_SYMBOLS), bool)
    first = {}
    last = {}
    for left, right, merged_id in merges.tolist():
        first[merged_id], last[merged_id] = first.get(left, left), last.get(
            right, right
        )
        can_merge[
            last.get(left, left) % _BOUNDARY_SYMBOLS,
            first.get(right, right) % _BOUNDARY_SYMBOLS,
        ] = True
    return can_merge


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the left, so ``a a a`` merges to ``aa a``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next code point from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(0x100))
    ]
