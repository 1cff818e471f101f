"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., EACL 2017).

The model is trained on a bounded sample and has a fixed size. Inference reads every word of every text in one pass
without a shuffle. Part of the sample is held out to calibrate probabilities and to set a threshold on familiarity (the
fraction of subwords seen in training), so the model can reject low-confidence predictions and unknown languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    ceil,
    col,
    lit,
    regexp_replace,
)

from peakpay.llm.batches import (
    WordBatch,
    map_texts,
    concat_ranges,
    splitmix64,
    segment_sums,
    segment_offsets,
    sanitize_text,
)
from peakpay.llm.expressions import let, deterministic_uniform, split_words
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
#: Subwords use far more memory than their words, so they are generated in batches of this many words.
_WORD_BATCH_SIZE = 1024
#: Every Nth example is held out for calibration.
_CALIBRATION_PERIOD = 5
_CALIBRATION_EXCERPTS = 2000
#: Minimum number of SGD updates, even for a tiny sample, because the embeddings are initialized to zero.
_MIN_UPDATES = 4000
#: Learning rate multiplier for the embeddings, since averaging scales down the gradient of each one.
_EMBEDDING_RATE = 100
#: A text is rejected if its familiarity is below this fraction of a low quantile of held-out familiarity.
_FAMILIARITY_MARGIN = 0.75
_FAMILIARITY_QUANTILE = 0.02


@dataclass(frozen=True)
class TrainingSettings:
    #: Sample size limits: total documents (split evenly across languages) and evenly spaced words per document.
    max_documents: int = 5000
    words_per_document: int = 100
    #: Longer words in the sample, e.g. in scripts without spaces, are split into chunks of this length.
    max_word_chars: int = 24
    buckets: int = 2**17
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.05
    #: Minimum calibrated probability. The default rejects predictions that are more likely wrong than right.
    min_score: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: One embedding per subword hash bucket, and the weights that map the mean embedding to language logits.
    embeddings: np.ndarray
    weights: np.ndarray
    #: Whether each bucket contains a subword seen in training.
    is_familiar: np.ndarray
    min_score: float
    min_familiarity: float = 0.0
    #: Logits are scaled by ``sharpness * n / (n + half_length)`` for ``n`` subwords, as short texts give less evidence.
    sharpness: float = 1.0
    half_length: float = 1.0

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for each text."""
        words = WordBatch.of(texts)
        starts = range(0, max(len(words.distinct), 1), _WORD_BATCH_SIZE)
        codes = words.codes.astype(np.intp)
        word_sums = np.hstack(
            [
                self._sums(words.distinct[start : start + _WORD_BATCH_SIZE])
                for start in starts
            ]
        )
        counts, *sums = (segment_sums(row[codes], words.counts) for row in word_sums)
        familiarity, *averages = sums / np.maximum(counts, 1)
        _, weights = self._fewest_columns
        logits = np.column_stack(averages) @ weights
        probabilities = self.calibrated(logits, counts)
        labels = np.where(
            counts > 0,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(familiarity > 0, probabilities.max(axis=1), 0.0)
        rejected = (
            (scores == 0)
            | (scores < self.min_score)
            | (familiarity < self.min_familiarity)
        )
        columns = {
            "lang_pred": pa.array(labels, pa.string()),
            "score": scores,
            "rejected": rejected,
        }
        return pa.record_batch(columns).to_struct_array()

    def calibrated(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.half_length))[:, None]
        )

    def _sums(self, words: pa.Array) -> np.ndarray:
        """Return per-word totals as rows: subword count, familiar subword count, then the sum of each feature."""
        subwords, subword_counts = _subwords(words, len(self.embeddings))
        features, _ = self._fewest_columns
        values = self.is_familiar[subwords].astype(np.float64), *features.take(
            subwords, axis=1
        )
        return np.stack(
            [subword_counts, *(segment_sums(row, subword_counts) for row in values)]
        )

    @cached_property
    def _fewest_columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Bucket features to average and their output weights. With few languages, premultiplying is cheaper."""
        features = self.embeddings.T.astype(np.float64, order="C")
        weights = self.weights
        if len(self.languages) < len(features):
            return weights.T @ features, np.eye(len(self.languages))
        return features, weights


def train_language_model(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Sampling depends only on the texts, not on row order or ids, and duplicates count once. If there is no training
    data, the model rejects every text as undetermined.
    """
    sample = _collect_training_sample(documents, settings)
    encoded = sample["lang"].combine_chunks().dictionary_encode()
    languages = encoded.dictionary.to_pylist() or [UNDETERMINED]
    rng = np.random.default_rng(settings.seed)
    model = LanguageModel(
        languages,
        embeddings=np.zeros((settings.buckets, settings.dimensions), np.float32),
        weights=rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, len(languages))
        ).astype(np.float32),
        is_familiar=np.zeros(settings.buckets, bool),
        min_score=settings.min_score,
    )
    if not len(sample):
        return model

    labels = encoded.indices.to_numpy()
    examples = _TrainingExamples(sample["text"].combine_chunks(), settings.buckets)
    index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_held_out = index_in_language % _CALIBRATION_PERIOD == _CALIBRATION_PERIOD - 1
    _fit_sgd(model, examples, labels, np.flatnonzero(~is_held_out), settings, rng)
    return (
        _calibrate(model, examples, labels, np.flatnonzero(is_held_out), rng)
        if is_held_out.any()
        else model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``), its probability (``score``) and ``rejected``.

    Predictions use only ``text``. A text that is null or has no letters gets language ``und`` and score 0. The score
    is also 0 if none of the text's subwords were seen in training. Ties go to the language that sorts first.
    """
    return documents.select("doc_id", _predict_language(model).alias("it")).select(
        "doc_id", "it.*"
    )


def filter_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject."""
    return documents.filter(~_predict_language(model)["rejected"])


def _predict_language(model: LanguageModel) -> Column:
    return map_texts(
        "text",
        model.predict,
        "struct<lang_pred: string, score: double, rejected: boolean>",
    )


def _collect_training_sample(
    documents: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Collect a bounded sample sorted by ``lang``, reducing each ``text`` to evenly spaced words containing a letter."""
    labelled = documents.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn(
        "draw", deterministic_uniform(lit(settings.seed), "text")
    )
    lang_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("draw").alias("size")
    )
    lang_counts = materialize_with_metrics(lang_counts, "language-sizes")
    # Stratify the sample: scaling each draw by its language's size interleaves the languages in sort order.
    ranked = lookup_join(labelled, lang_counts, ["lang"]).withColumn(
        "turn", col("draw") * col("size")
    )
    sampled = ranked.filter(
        col("turn") < settings.max_documents / max(lang_counts.count, 1)
    )

    def subsample_words(words: Column) -> Column:
        stride = ceil(F.size(words) / settings.words_per_document)
        return array_join(F.filter(words, lambda _, index: index % stride == 0), " ")

    chunked_text = regexp_replace(
        sanitize_text("text"), rf"\S{{{settings.max_word_chars}}}", "$0 "
    )
    words_with_letters = F.filter(
        split_words(chunked_text), lambda word: word.rlike(r"\p{L}")
    )
    examples = sampled.select(
        "turn", "lang", let(words_with_letters, subsample_words).alias("text")
    ).distinct()
    sample = examples.orderBy("turn", "lang").limit(settings.max_documents).toArrow()
    return sample.sort_by([("lang", "ascending"), ("turn", "ascending")])


class _TrainingExamples:
    """Subword bucket ids for the texts in the training sample."""

    def __init__(self, texts: pa.Array, buckets: int):
        words = WordBatch.of(texts)
        self._words = np.split(words.codes, np.cumsum(words.counts)[:-1])
        self._subwords, self._per_word = _subwords(words.distinct, buckets)
        self._starts = segment_offsets(self._per_word)

    def whole(self, row: int) -> np.ndarray:
        return self._subwords_of(self._words[row])

    def excerpts(
        self, rows: np.ndarray, rng: np.random.Generator
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield random word spans from reshuffled ``rows`` indefinitely, so the model also learns short texts."""
        while True:
            for row in rng.permutation(rows):
                word_ids = self._words[row]
                length = int((len(word_ids) + 1) ** rng.random())
                start = rng.integers(len(word_ids) - length + 1)
                yield row, self._subwords_of(word_ids[start : start + length])

    def _subwords_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self._subwords[
            concat_ranges(self._starts[word_ids], self._per_word[word_ids])
        ]


def _fit_sgd(
    model: LanguageModel,
    examples: _TrainingExamples,
    labels: np.ndarray,
    rows: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place with stochastic gradient descent, decaying the learning rate linearly to 0."""
    for row in rows:
        model.is_familiar[examples.whole(row)] = True
    embeddings = model.embeddings
    weights = model.weights
    rates = np.linspace(
        settings.learning_rate,
        0,
        max(settings.epochs * len(rows), _MIN_UPDATES),
        dtype=np.float32,
    )
    for rate, (row, subwords) in zip(rates, examples.excerpts(rows, rng), strict=False):
        buckets, counts = np.unique(subwords, return_counts=True)
        frequencies = (counts / max(len(subwords), 1)).astype(np.float32)
        hidden = frequencies @ embeddings[buckets]
        error = _softmax(hidden @ weights)
        error[labels[row]] -= 1
        embeddings[buckets] -= np.outer(
            frequencies, rate * _EMBEDDING_RATE * (weights @ error)
        )
        weights -= np.outer(hidden, rate * error)


def _calibrate(
    model: LanguageModel,
    examples: _TrainingExamples,
    labels: np.ndarray,
    rows: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search logit scaling to minimize cross-entropy on held-out ``rows``, and set the familiarity threshold."""
    sampled_rows, excerpts = zip(
        *islice(examples.excerpts(rows, rng), _CALIBRATION_EXCERPTS), strict=True
    )
    counts = np.array([len(subwords) for subwords in excerpts])
    sums = np.array([model.embeddings[subwords].sum(axis=0) for subwords in excerpts])
    logits = sums / np.maximum(counts, 1)[:, None] @ model.weights
    # Label smoothing prevents overconfidence when a small held-out set has no misclassifications.
    smoothing = 1 / (len(rows) + 2)
    targets = np.full(logits.shape, smoothing / len(model.languages))
    targets[np.arange(len(sampled_rows)), labels[list(sampled_rows)]] += 1 - smoothing

    def cross_entropy(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.calibrated(logits, counts) + 1e-30)).sum()

    param_grid = product(np.geomspace(0.25, 8, 16), [1.0, 4.0, 16.0, 64.0, 256.0])
    best = min(
        (
            replace(model, sharpness=scale, half_length=length)
            for scale, length in param_grid
        ),
        key=cross_entropy,
    )
    familiarity = [
        model.is_familiar[subwords].sum() / max(len(subwords), 1)
        for subwords in map(examples.whole, rows)
    ]
    return replace(
        best,
        min_familiarity=_FAMILIARITY_MARGIN
        * np.quantile(familiarity, _FAMILIARITY_QUANTILE),
    )


def _subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash bucket ids of the words' character n-grams, and the n-gram count per word.

    Words are lowercased. Any non-letter is a boundary, which an n-gram may start or end with but not cross.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.cast(pa.string())), " ", ""
    )
    characters = np.frombuffer(
        ("".join(padded.to_pylist()) + " " * _MAX_SUBWORD_LENGTH).encode("utf-32-le"),
        "<U1",
    )
    is_letter = np.strings.isalpha(characters)
    codes = characters.view(np.uint32) * is_letter
    size = len(characters) - _MAX_SUBWORD_LENGTH

    hashes = np.zeros(size, np.uint64)
    bucket_ids = np.empty((size, _MAX_SUBWORD_LENGTH), np.int32)
    has_letter = np.zeros(size, bool)
    is_within_word = np.ones(size, bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = splitmix64(hashes + codes[offset : size + offset] + np.uint64(1))
        has_letter |= is_letter[offset : size + offset]
        bucket = (hashes >> 32) * np.uint64(buckets) >> 32
        bucket_ids[:, offset] = np.where(
            has_letter & is_within_word, bucket.astype(np.int32), -1
        )
        if offset:
            is_within_word &= is_letter[offset : size + offset]
    is_subword = bucket_ids >= 0
    return bucket_ids[is_subword], segment_sums(
        is_subword.sum(axis=1), pc.utf8_length(padded).to_numpy()
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
