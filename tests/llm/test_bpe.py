"""Test BPE encoding and decoding against ``tokenizers``, the reference library for the vocabulary format."""

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from peakpay.llm import bpe
from tests.llm.corpus import create_documents_df, odd_documents
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

EDGE_CASE_FRAGMENTS = [
    *"a aa aaa aaaa l ll 's 'LL 't ' !!! ... 1 23 ½ Σ ΑΣ İ ß ſ é e\u0301 \u0338 한 中文 😀 👩‍💻 </w>".split(),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "\ua7cb",
        "\u0558",
        "\u1abf\u0334",
    ),
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u180e\u2003\u2028\u200b\ufeff\x00",
]


@cache
def both(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=8,
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_matches_reference_on_first_two_unicode_planes():
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "a".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert_matches_reference_tokenizer(WORD_ENDS, texts)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_matches_reference_on_very_long_words(name):
    alphabets = (
        "abcdefghijklmnopqrstuvwxyz",
        "acgt",
        "a",
        "的一是不了人我在有他",
        ["the", "ing", "ción", "über", "s"],
    )
    assert_matches_reference_tokenizer(
        name,
        [
            "".join(random.Random(0).choices(alphabet, k=100_000))
            for alphabet in alphabets
        ],
    )


def test_byte_level_encoding_round_trips_without_shuffle(spark, capsys):
    tokenizer, _ = both(BYTE_LEVEL)
    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, odd_documents()), tokenizer), tokenizer
    )
    assert collect_sorted(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text, *_ in odd_documents()
    )
    encoded = bpe.encode(
        create_df(spark, [(1, "a")], "doc_id long, text string"), tokenizer
    )
    assert "Exchange" not in get_physical_plan(encoded, capsys)


def test_decode_skips_null_and_unknown_ids(spark):
    tokenizer, reference = both(WORD_ENDS)
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**9, 49407])]
    encoded = create_df(spark, rows, "doc_id long, token_ids array<long>")
    expected = reference.decode([320, 49407], skip_special_tokens=False)
    assert collect_sorted(bpe.decode(encoded, tokenizer)) == [
        (1, ""),
        (2, ""),
        (3, expected),
    ]


def test_rejects_merges_ranked_before_their_inputs():
    with pytest.raises(ValueError, match="rank after"):
        bpe.MergeTable.of(np.array([[2, 0, 3], [0, 1, 2]]))
