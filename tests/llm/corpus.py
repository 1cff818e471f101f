"""Small test corpora. All languages, texts and abusive content are synthetic."""

import random
import re
from functools import cache
from itertools import accumulate

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

#: Names that the jobs use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "address cell class_id count document draw host it kept n_bytes n_tokens node path probability rejected row rule "
    "score shard_id size stays toxic turn verdict word"
).split()

SYLLABLES = {
    "ka": "ka ki ku ta ti to na ni mo ri su ya",
    "el": "el ar or an ien wen dor lin mir thal é ë",
    "zv": "zv br st ov sk ych prz dz ło ść ej ak",
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def vocabulary(lang):
    rng = random.Random(lang)
    words = list(
        dict.fromkeys(
            "".join(rng.choices(SYLLABLES[lang].split(), k=1 + n // 40 % 4))
            for n in range(4000)
        )
    )
    return words, list(accumulate(1 / rank for rank in range(3, len(words) + 3)))


def generate_text(rng, lang="ka", n_words=120):
    """Generate sentences and paragraphs with Zipf-like word frequencies."""
    words, cum_weights = vocabulary(lang)
    text, is_sentence_start = "", True
    for word in rng.choices(words, cum_weights=cum_weights, k=n_words):
        suffix = rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 5, 3])[0]
        text = text + (word.capitalize() if is_sentence_start else word) + suffix
        is_sentence_start = "." in suffix
    return text.strip()


def generate_documents(count, seed=0, n_words=120):
    rng = random.Random(seed)
    languages = list(SYLLABLES)
    return [
        (
            n,
            generate_text(rng, languages[n % 3], n_words),
            languages[n % 3],
            f"site{n % 4}",
        )
        for n in range(count)
    ]


@cache
def odd_documents():
    """Return edge cases: nulls in every column, empty, blank and very long texts, and a duplicate row and ID."""
    rng = random.Random(1)
    duplicate_row = (1005, generate_text(rng), "ka", "site0")
    return [
        (1000, None, "ka", "site0"),
        (1001, "", "ka", "site0"),
        (1002, " \t\r\n\x0b\x0c", None, None),
        (1003, "12 34 ?!", "el", "site1"),
        (1004, generate_text(rng, "el", 30_000), "el", "site1"),
        duplicate_row,
        duplicate_row,
        (1005, generate_text(rng), "ka", None),
        (1006, generate_text(rng, "zv"), None, "site2"),
        (1007, "x" * 50_000, "ka", "site2"),
        (1008, "Ünï\u00a0cödé\u2028😀 \x00 \x1c\x85 ΟΔΟΣ", "ka", "site3"),
        (None, generate_text(rng), "ka", "site3"),
        (None, None, None, None),
    ]


def create_documents_df(spark, rows):
    """Create a two-partition documents DataFrame with extra columns whose names collide with those the jobs use."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.repartition(2).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_unchanged_columns(result_table, input_df):
    assert result_table.column_names == input_df.columns
    assert all(
        set(result_table[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMNS
    )
