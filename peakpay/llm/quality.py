"""Document quality filters based on simple counts and on histogram distances from per-language profiles.

Low-quality text such as symbol runs, all-caps text, menus and repeated words differs from prose in its distribution of
either character classes or common words. Both histograms are compared with reference profiles learned from the corpus,
using the Jensen-Shannon distance. Only built-in Spark functions are used, and scoring a document needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    median,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from peakpay.functions.constants import complex_literal
from peakpay.llm.expressions import (
    array_sum,
    let,
    split_paragraphs,
    text_or_empty,
    split_words,
)

#: Character classes: uppercase, digits and prose punctuation. Two more cover other letters and everything else.
_MARKED_CHAR_CLASSES = (r"\p{Lu}", r"\p{N}", r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}")
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"

_WINDOW_WORDS = 8
#: Common words should be function words, which are short. Frequent long words tend to be topic-specific.
_COMMON_WORD_CHARS = 5
#: Word frequencies are medians over this many folds per language, so a heavily duplicated or huge text can't skew them.
_FOLDS = 5
_UNDETERMINED = "und"
_PROFILES_TYPE = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class DistanceRule:
    """A distance threshold. Short texts have more sampling noise, so they get a looser threshold or are exempt."""

    #: The threshold for a very long text.
    max_distance: float
    #: The squared threshold increases by ``noise / length``, where length is in characters or words.
    noise: float
    #: Texts with fewer characters or words than this always pass.
    min_length: int

    def passes(self, distance: Column, length: Column) -> Column:
        threshold = sqrt(self.max_distance**2 + self.noise / greatest(length, lit(1)))
        return (length < self.min_length) | coalesce(distance <= threshold, lit(True))


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    characters: DistanceRule = DistanceRule(
        max_distance=0.2, noise=24.0, min_length=100
    )
    words: DistanceRule = DistanceRule(max_distance=0.28, noise=6.0, min_length=30)


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character class and word distributions for prose in one language."""

    lang: str
    #: The relative frequency of each character class.
    classes: list[float]
    #: The most common words and their frequencies relative to all words.
    words: list[str]
    shares: list[float]


def learn_language_profiles(
    documents: DataFrame,
    num_common_words: int = 24,
    min_texts: int = 5,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Learn a profile from all documents of each ``lang`` that has at least ``min_texts`` distinct non-blank texts.

    Medians make the profiles robust to low-quality documents. Documents without a language form a profile only if no
    language qualifies. Only the ``max_languages`` largest languages are kept, which bounds the result size; documents
    in other languages are scored against the closest profile.
    """
    text = col("text")
    texts = documents.select(
        coalesce("lang", lit(_UNDETERMINED)).alias("lang"), "text"
    ).filter(text.rlike(r"\S"))

    def to_per_mille(counts: Column) -> Column:
        return transform(
            counts, lambda count: F.round(1000 * count / array_sum(counts)).cast("int")
        )

    profile = let(
        let(_strip_common_chars(text), partial(_count_char_classes, text)), to_per_mille
    )
    profiles = texts.select("lang", xxhash64(text), profile.alias("profile")).distinct()
    medians = array(
        *(
            median(col("profile")[index]) / 1000
            for index in range(len(_MARKED_CHAR_CLASSES) + 2)
        )
    )
    classes = profiles.groupBy("lang").agg(
        medians.alias("classes"), F.count("*").alias("n_texts")
    )
    top_languages = (
        classes.filter(col("n_texts") >= min_texts)
        .orderBy(desc("n_texts"), "lang")
        .limit(max_languages)
    )
    class_shares = {row.lang: row.classes for row in top_languages.collect()}
    if len(class_shares) > 1:
        class_shares.pop(_UNDETERMINED, None)
    common_words = _get_common_words(
        texts.filter(col("lang").isin(list(class_shares))), num_common_words
    )
    return [
        LanguageProfile(row.lang, class_shares[row.lang], row.words, row.shares)
        for row in sorted(common_words.collect())
    ]


def assess_quality(
    documents: DataFrame,
    references: Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row per document with its ``doc_id``, quality metrics and ``kept`` flag.

    * ``n_words`` counts the words separated by ASCII whitespace, and ``word_chars`` counts their code points.
    * ``n_symbols`` counts the characters ``#*$%&|<>``.
    * ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    * ``n_repeat_words`` counts the words covered by 8-grams that occur more than once.
    * ``base_failed`` is true if the text has too few words or too many repeated ones. A null text has no words.
    * ``class_distance`` and ``word_distance`` range from 0 to 1 and are measured against ``reference``: the declared
      language if the text matches it, or the best match if it does not or ``lang`` is null or unknown. Both are null
      if the text has no words or there are no references, in which case only the base rules apply.

    If ``references`` is omitted, profiles are learned from ``documents``. Duplicate rows get the same result.
    """
    return documents.select(
        "doc_id", _build_assessment(documents, references, rules).alias("it")
    ).select("doc_id", "it.*")


def keep_good(
    documents: DataFrame,
    references: Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as kept."""
    return documents.filter(_build_assessment(documents, references, rules)["kept"])


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between histograms of any scale, or null if either is all zeros."""

    def divergence_term(p: Column, q: Column) -> Column:
        return sum(
            when(share > 0, share * log2(2 * share / (p + q))).otherwise(0.0)
            for share in (p, q)
        )

    def normalize(histogram: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return when(total > 0, transform(histogram, lambda count: count / total))

        return let(array_sum(histogram, "double"), divide_by_total)

    terms = zip_with(
        let(counts, normalize), let(other_counts, normalize), divergence_term
    )
    return sqrt(F.abs(array_sum(terms, "double")) / 2)


def _build_assessment(
    documents: DataFrame,
    references: Sequence[LanguageProfile] | None,
    rules: QualityRules,
) -> Column:
    """Build all metrics as a single expression, so that filtering on ``kept`` still splits the text only once."""
    references = (
        learn_language_profiles(documents) if references is None else references
    )
    vocabulary = sorted({word for reference in references for word in reference.words})
    text = text_or_empty("text")

    def compute_metrics(words: Column, unusual: Column) -> Column:
        n_dup_lines = let(
            split_paragraphs(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            F.length(_remove_chars(unusual, "^#*$%&|<>"))
            .cast("long")
            .alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _count_char_classes(text, unusual).alias("classes"),
            F.filter(words, lambda word: word.isin(vocabulary)).alias("common"),
        )

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )

        def build_result(fit: Column) -> Column:
            return struct(
                n_words.alias("n_words"),
                array_sum(metrics["classes"]).alias("word_chars"),
                *(
                    metrics[name].alias(name)
                    for name in ("n_symbols", "n_dup_lines", "n_repeat_words")
                ),
                base_failed.alias("base_failed"),
                (~base_failed & ~fit["failed"].eqNullSafe(True)).alias("kept"),
                *(
                    fit[name].alias(name)
                    for name in ("reference", "class_distance", "word_distance")
                ),
            )

        return let(
            when(n_words > 0, _best_profile_fit(metrics, references, rules)),
            build_result,
        )

    metrics = let(
        _strip_common_chars(text),
        lambda unusual: let(
            split_words(text), partial(compute_metrics, unusual=unusual)
        ),
    )
    return let(metrics, apply_rules)


def _best_profile_fit(
    metrics: Column, references: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    """Return the fit to the declared language's profile if it passes, otherwise the best fit across all profiles."""
    profiles = complex_literal(
        [asdict(reference) for reference in references], _PROFILES_TYPE
    )
    common_words = metrics["common"]
    n_words = metrics["n_words"]

    def append_remainder(bins: Column, total: Column | float) -> Column:
        return let(
            bins,
            lambda values: array_append(
                values, greatest(total - array_sum(values, "double"), lit(0))
            ),
        )

    def score_profile(reference: Column) -> Column:
        def check_distances(distances: Column) -> Column:
            class_distance = distances[0]
            word_distance = distances[1]
            passes_char_rule = rules.characters.passes(
                class_distance, array_sum(metrics["classes"])
            )
            return struct(
                (
                    ~(passes_char_rule & rules.words.passes(word_distance, n_words))
                ).alias("failed"),
                word_distance.alias("word_distance"),
                class_distance.alias("class_distance"),
                reference["lang"].alias("reference"),
            )

        def count_occurrences(word: Column) -> Column:
            return (size(common_words) - size(array_remove(common_words, word))).cast(
                "double"
            )

        histogram = append_remainder(
            transform(reference["words"], count_occurrences), n_words
        )
        word_distance = jensen_shannon_distance(
            histogram, append_remainder(reference["shares"], 1.0)
        )
        return let(
            array(
                jensen_shannon_distance(metrics["classes"], reference["classes"]),
                word_distance,
            ),
            check_distances,
        )

    declared_fits = transform(
        F.filter(profiles, lambda reference: reference["lang"] == col("lang")),
        score_profile,
    )
    passing_fits = F.filter(declared_fits, lambda fit: ~fit["failed"])
    return coalesce(get(passing_fits, 0), array_min(transform(profiles, score_profile)))


def _remove_chars(text: Column, char_class: str) -> Column:
    return regexp_replace(text, f"[{char_class}]+", "")


def _strip_common_chars(text: Column) -> Column:
    """Remove spaces and the letters a to z, so that later counts scan a much shorter string."""
    return _remove_chars(text, "a-z ")


def _count_char_classes(text: Column, unusual: Column) -> Column:
    """Count the text's non-whitespace characters by character class."""
    word_chars = F.length(replace(text, lit(" "))) - F.length(
        _remove_chars(unusual, r"^\s")
    )

    def count_by_class(marked: Column) -> Column:
        counts = (
            F.length(_remove_chars(marked, f"^{char_class}"))
            for char_class in _MARKED_CHAR_CLASSES
        )
        return array(
            word_chars - F.length(marked),
            *counts,
            F.length(_remove_chars(marked, "".join(_MARKED_CHAR_CLASSES))),
        )

    return let(_remove_chars(unusual, rf"\s{_PLAIN_LETTERS}"), count_by_class).cast(
        "array<long>"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram. N-grams are compared by hash."""

    def combine_hashes(hashes: Column, span: int) -> Column:
        count = size(hashes) - span
        halves = F.slice(hashes, 1, count), F.slice(hashes, span + 1, count)
        return zip_with(
            *halves, lambda left, right: left.bitwiseXOR(shiftleft(right, span))
        )

    def find_duplicate_offsets(ngrams: Column, mask: Column) -> Column:
        """Find duplicate n-grams. Offsets are packed into the low hash bits, as longs sort much faster than structs."""

        def collect_offsets(sorted_keys: Column) -> Column:
            def get_offset(index: Column) -> Column:
                return sorted_keys[index].bitwiseAND(mask).cast("int")

            indices = sequence(lit(1), size(sorted_keys) - 1)
            duplicates = F.filter(
                indices,
                lambda index: ngrams[get_offset(index)]
                == ngrams[get_offset(index - 1)],
            )
            offset_pairs = transform(
                duplicates,
                lambda index: array(get_offset(index - 1), get_offset(index)),
            )
            return sort_array(array_distinct(flatten(offset_pairs)))

        return let(
            sort_array(
                transform(
                    ngrams,
                    lambda ngram, offset: ngram.bitwiseOR(mask) - (mask - offset),
                )
            ),
            collect_offsets,
        )

    def count_covered_words(offsets: Column) -> Column:
        return array_sum(
            transform(
                offsets,
                lambda offset, i: least(
                    get(offsets, i + 1) - offset, lit(_WINDOW_WORDS)
                ),
            )
        )

    def count_repeats(ngrams: Column) -> Column:
        offset_mask = F.pow(2, F.length(F.bin(size(ngrams)))).cast("long") - 1
        offsets = let(offset_mask, lambda mask: find_duplicate_offsets(ngrams, mask))
        return when(
            size(array_distinct(ngrams)) < size(ngrams),
            let(offsets, count_covered_words),
        ).otherwise(0)

    # Combine word hashes into 2-gram, then 4-gram, then 8-gram hashes.
    ngrams = transform(words, lambda word: xxhash64(word))
    for span in (1, 2, 4):
        ngrams = let(ngrams, partial(combine_hashes, span=span))
    return when(size(words) > _WINDOW_WORDS, let(ngrams, count_repeats)).otherwise(0)


def _get_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the most common short ``words`` and their ``shares`` per ``lang``, pre-aggregating before the shuffle."""
    fold_counts = (
        F.sum(when(col("fold") == fold, col("count")).otherwise(0))
        for fold in range(_FOLDS)
    )
    # A null word is the rollup row for all words, including long ones, so totals are computed in the same pass.
    word_counts = (
        texts.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
        .select("lang", "fold", explode(split_words(col("text"))).alias("word"))
        .groupBy(
            "lang",
            "fold",
            when(F.length("word") <= _COMMON_WORD_CHARS, col("word")).alias("word"),
        )
        .count()
        .withColumn("word", explode(array_distinct(array("word", lit(None)))))
        .groupBy("lang", "word")
        .agg(array(*fold_counts).alias("counts"))
    )
    median_count = sort_array("counts")[_FOLDS // 2]
    sort_keys = (
        col("word").isNotNull(),
        desc(median_count),
        desc(array_max("counts")),
        "word",
    )
    # Spark applies the rank limit within each task first, so no partition receives a language's entire vocabulary.
    ranked = word_counts.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    )
    top_by_lang = ranked.filter(col("rank") <= top_n + 1).groupBy("lang")
    top_by_lang = top_by_lang.agg(
        sort_array(collect_list(struct("rank", "word", "counts"))).alias("top")
    )

    def median_share(entry: Column) -> Column:
        shares = sort_array(
            array_compact(
                zip_with(entry["counts"], col("top")[0]["counts"], try_divide)
            )
        )
        return shares[floor(size(shares) / 2)]

    top = F.slice("top", 2, top_n)
    return top_by_lang.select(
        "lang", top["word"].alias("words"), transform(top, median_share).alias("shares")
    )
