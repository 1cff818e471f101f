"""Voters: heuristic labelling functions that either vote on a text or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peakpay.llm.toxicity.terms import TermBatch


@dataclass(frozen=True)
class Lexicon:
    """Votes if enough words match ``terms``. A term is a lowercase word, or a 4 to 6 letter prefix plus ``*``."""

    name: str
    terms: Sequence[str]
    min_words: int = 1
    min_share: float = 0.0
    #: True if a vote labels the text as toxic, False if it labels it as clean.
    accuses: bool = True


@dataclass(frozen=True)
class Pattern:
    """Votes if a regular expression (RE2 syntax) matches anywhere in a text."""

    name: str
    expression: str
    accuses: bool = True


Voter = Lexicon | Pattern

#: Common abusive and polite English expressions. Lexicons for other languages are mined from labelled examples.
STANDARD_VOTERS = (
    Lexicon(
        "name calling",
        "clown cretin* dimwit* fool idiot* imbecile jerk loser losers moron* twit".split(),
    ),
    Lexicon(
        "belittling",
        "brainless dumb ignorant incompetent pathetic stupid* ugly useless worthless".split(),
    ),
    Lexicon(
        "dehumanising",
        "disgusting filth garbage parasite scum* subhuman trash vermin vile".split(),
    ),
    Lexicon(
        "profanity",
        "arsehole asshole bastard bitch* bullshit crap fuck* shit* wanker".split(),
    ),
    Pattern(
        "personal attack",
        r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|fool|loser|stupid|pathetic)",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:kill yourself|go die|shut up|go to hell|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    ),
    Pattern(
        "masked swearing",
        r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|id[1!]ot|idi0t)",
    ),
    Pattern("shouting", r"(?:\b[A-Z]{3,}[ ,]+){2}[A-Z]{3,}!"),
    Lexicon(
        "courtesy",
        "appreciate grateful kindly please regards sincerely thank* welcome".split(),
        accuses=False,
    ),
)


def compute_vote_masks(terms: TermBatch, voters: Sequence[Voter]) -> np.ndarray:
    """Return a bitmask for each text, with bit ``n`` set if voter ``n`` votes."""
    vocabulary = sorted(
        {term for voter in voters if isinstance(voter, Lexicon) for term in voter.terms}
    )
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}
    row_ids, term_ids = terms.find(vocabulary)
    vote_masks = np.zeros(len(terms.texts), np.int64)
    for bit, voter in enumerate(voters):
        if isinstance(voter, Pattern):
            votes = pc.match_substring_regex(terms.texts, voter.expression).to_numpy(
                zero_copy_only=False
            )
        else:
            in_lexicon = np.isin(
                term_ids, [term_to_id[term] for term in voter.terms]
            ).any(axis=1)
            match_counts = np.bincount(row_ids[in_lexicon], minlength=len(vote_masks))
            votes = match_counts >= np.maximum(
                voter.min_words, voter.min_share * terms.word_counts
            )
        vote_masks[votes] |= 1 << bit
    return vote_masks


def poll(texts: pa.Array, voters: Sequence[Voter]) -> pa.Array:
    """Return a struct for each text with its vote mask (``ballot``) and near-duplicate MinHash (``family``)."""
    terms = TermBatch(texts)
    return pa.record_batch(
        {"ballot": compute_vote_masks(terms, voters), "family": terms.families()}
    ).to_struct_array()
