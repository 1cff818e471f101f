"""Language-agnostic mining of terms that indicate toxicity, and construction of lexicon voters from them."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from peakpay.llm.batches import slice_by_size
from peakpay.llm.expressions import deterministic_uniform
from peakpay.llm.toxicity.terms import STEM_MARKER, TermBatch
from peakpay.llm.toxicity.voters import Lexicon
from peakpay.sources.scratch import materialize_with_metrics

_MIN_PRECISION = 0.5
#: Minimum total attribution per term, after each toxic text's label is split among the candidate terms it contains.
_MIN_BLAME = 0.4
_SUSPECTS_PER_TERM = 10
#: Maximum number of candidate terms sent to tasks (a few megabytes). Affects performance only, not results.
_MAX_LISTED = 250_000
_COUNTS_TYPE = "term string, toxic double, total long"

_WORD_LISTS, _STEM_LISTS = 4, 3
#: Number of voters returned by :func:`build_mined_voters`.
MINED_VOTERS = _WORD_LISTS + _STEM_LISTS + 2


def mine_terms(
    examples: DataFrame, base_rate: float, smoothing: int, max_terms: int
) -> list[str]:
    """Return the terms that best explain the toxic ``examples``, in descending order of attribution.

    ``examples`` is a materialized DataFrame of ``text`` and ``toxic``, a label or probability with mean ``base_rate``.
    The texts containing a term must be mostly toxic even after adding ``smoothing`` clean pseudo-counts. A rare term
    can appear in a few toxic texts by chance, so it also needs enough attribution against the other candidates in them.
    """
    candidates = _best(
        _find_candidate_terms(examples, base_rate, smoothing),
        "toxic",
        _SUSPECTS_PER_TERM * max_terms,
    )

    toxic_examples = examples.filter(col("toxic") >= 0.5)
    scores = toxic_examples.mapInArrow(
        partial(_attribute_toxicity, suspects=candidates), "term string, blame double"
    )
    scores = scores.groupBy("term").agg(F.round(F.sum("blame"), 6).alias("blame"))
    return _best(scores.filter(col("blame") >= _MIN_BLAME), "blame", max_terms)


def build_mined_voters(terms: Sequence[str]) -> list[Lexicon]:
    """Split the terms into disjoint lexicons, whose agreement indicates their accuracy, and add two with all terms."""
    words = [term for term in terms if not term.endswith(STEM_MARKER)]
    stems = [term for term in terms if term.endswith(STEM_MARKER)]
    return [
        *(
            Lexicon(f"mined words {index}", words[index::_WORD_LISTS])
            for index in range(_WORD_LISTS)
        ),
        *(
            Lexicon(f"mined stems {index}", stems[index::_STEM_LISTS])
            for index in range(_STEM_LISTS)
        ),
        Lexicon("mined terms, repeatedly", terms, min_words=2),
        Lexicon("mined terms, densely", terms, min_words=2, min_share=0.005),
    ]


def _find_candidate_terms(
    examples: DataFrame, base_rate: float, smoothing: int
) -> DataFrame:
    """Return the terms that occur mostly in toxic texts, with their exact counts over all ``examples``.

    A text labelled 0 can only lower a term's precision. The first pass therefore counts the other texts and a similar
    number of clean ones, which prunes most terms. The second pass, over the remaining clean texts, shuffles counts
    only for the remaining candidates.
    """

    def filter_by_precision(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("term").agg(
            F.round(F.sum("toxic"), 6).alias("toxic"), F.sum("total").alias("total")
        )
        precision = col("toxic") / (col("total") + smoothing)
        has_high_toxic_rate = col("toxic") / col("total") > (2 + base_rate) / 3
        return totals.filter((precision >= _MIN_PRECISION) & has_high_toxic_rate)

    is_deferred = col("toxic").eqNullSafe(0) & (
        deterministic_uniform("text") >= base_rate
    )
    initial_counts = examples.filter(~is_deferred).mapInArrow(
        _count_texts, _COUNTS_TYPE
    )
    candidates = materialize_with_metrics(
        filter_by_precision(initial_counts), "candidates"
    )
    vocabulary = (
        candidates.rows.toArrow()["term"].combine_chunks()
        if candidates.count <= _MAX_LISTED
        else None
    )
    deferred_counts = examples.filter(is_deferred).mapInArrow(
        partial(_count_texts, listed=vocabulary), _COUNTS_TYPE
    )
    return filter_by_precision(candidates.rows.unionByName(deferred_counts))


def _best(terms: DataFrame, score_column: str, limit: int) -> list[str]:
    return [
        row.term
        for row in terms.orderBy(desc(score_column), "term").limit(limit).collect()
    ]


def _count_texts(
    batches: Iterable[pa.RecordBatch], listed: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency per slice, restricted to ``listed`` terms if given."""
    for terms, labels in _sliced(batches):
        vocabulary = terms.distinct() if listed is None else listed
        row_ids, term_ids, _, _ = terms.count(vocabulary)
        toxic_sums = np.bincount(term_ids, labels[row_ids], len(vocabulary)).astype(
            float
        )
        totals = np.bincount(term_ids, None, len(vocabulary))
        yield pa.record_batch(
            {"term": vocabulary, "toxic": toxic_sums, "total": totals}
        ).filter(pa.array(totals > 0))


def _attribute_toxicity(
    batches: Iterable[pa.RecordBatch], suspects: list[str]
) -> Iterator[pa.RecordBatch]:
    vocabulary = pa.array(suspects, pa.string())
    for terms, labels in _sliced(batches):
        row_ids, term_ids, counts, match_counts = terms.count(vocabulary)
        scores = np.bincount(
            term_ids, labels[row_ids] * counts / match_counts[row_ids], len(vocabulary)
        ).astype(float)
        yield pa.record_batch({"term": vocabulary, "blame": scores}).filter(
            pa.array(scores > 0)
        )


def _sliced(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[TermBatch, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]).to_numpy()):
            yield TermBatch(batch["text"][row_slice]), batch["toxic"][
                row_slice
            ].to_numpy()
