"""Cheap, noisy toxicity labeling functions: term lists and regexes, predefined or mined from labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopcast.llm.terms import (
    DENSE_HITS,
    DENSE_SHARE,
    STEM_MARKER,
    TermList,
    TermMatrix,
)

# A text's votes are packed into a single integer bitmask.
MAX_LABELING_FUNCTIONS = 62


@dataclass(frozen=True)
class LabelingFunction:
    """Votes for ``label`` if a text matches its RE2 pattern or meets its term thresholds.

    Terms must occur at least ``min_hits`` times and make up at least ``min_share`` of the text's
    words. If ``terms_by_fold`` is set, each text is matched against its fold's term list instead.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0
    label: int = 1
    terms_by_fold: Sequence[Sequence[str]] = ()


def _assign_folds(matrix: TermMatrix, n_folds: int) -> np.ndarray:
    """Assign each entry a fold by its text's word count, so duplicate texts share a fold."""
    return matrix.n_words[matrix.rows] % n_folds


def _with_stem_variants(words: str) -> list[str]:
    return [word + suffix for word in words.split() for suffix in ("", STEM_MARKER)]


# Common abusive terms by category and language, and courtesy terms that suggest non-toxic text.
_STUPIDITY_TERMS = _with_stem_variants(
    "idiot moron stupid imbecile cretin dumbass dimwit halfwit"
)
_CONTEMPT_TERMS = _with_stem_variants("loser pathetic worthless useless clown coward")
_DISGUST_TERMS = _with_stem_variants(
    "scum trash garbage filth disgusting vermin subhuman"
)
_PROFANITY_TERMS = _with_stem_variants(
    "fuck motherfuck shit bullshit asshole bastard bitch dickhead"
)
_GERMAN_INSULTS = _with_stem_variants(
    "arschloch dummkopf trottel vollidiot abschaum wichser mistkerl"
)
_FRENCH_INSULTS = _with_stem_variants(
    "connard connasse salaud salope abruti crétin imbécile"
)
_SPANISH_INSULTS = _with_stem_variants(
    "gilipollas imbécil estúpid cabrón pendej escoria malparid"
)
_COURTESY_TERMS = (
    "please thanks thank sincerely regards welcome danke bitte merci gracias".split()
)

STANDARD_LABELING_FUNCTIONS = (
    LabelingFunction("stupidity", _STUPIDITY_TERMS),
    LabelingFunction("contempt", _CONTEMPT_TERMS),
    LabelingFunction("disgust", _DISGUST_TERMS),
    LabelingFunction("profanity", _PROFANITY_TERMS),
    LabelingFunction(
        "repeated abuse",
        _STUPIDITY_TERMS + _CONTEMPT_TERMS + _DISGUST_TERMS + _PROFANITY_TERMS,
        min_hits=2,
    ),
    LabelingFunction("german abuse", _GERMAN_INSULTS),
    LabelingFunction("french abuse", _FRENCH_INSULTS),
    LabelingFunction("spanish abuse", _SPANISH_INSULTS),
    LabelingFunction("courtesy", _COURTESY_TERMS, min_hits=2, label=0),
    LabelingFunction(
        "personal attack",
        pattern=r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:idiot|moron|loser|stupid|pathetic)",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:(?:kill|hurt|stab|shoot) you(?:rself)?|hope you die|deserve to die)\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|go to hell|nobody likes you|i hate you)\b",
    ),
    LabelingFunction(
        "masked abuse",
        pattern=r"(?i)\b(?:f[*#]+c?k|sh[*!1]t|b[*!1]tch|[i1]d[i1]0t|m0r[o0]n)",
    ),
)


class LabelingFunctionSet:
    """Labeling functions that share a single term-matching pass over each text."""

    def __init__(self, labeling_functions: Sequence[LabelingFunction]):
        if len(labeling_functions) > MAX_LABELING_FUNCTIONS:
            raise ValueError(f"a panel has at most {MAX_LABELING_FUNCTIONS} voters")
        self.voters = list(labeling_functions)
        term_lists = [lf.terms_by_fold or [lf.terms] for lf in labeling_functions]
        terms = sorted(
            {
                term
                for folds in term_lists
                for fold_terms in folds
                for term in fold_terms
            }
        )
        self._terms = TermList(terms)
        self._listed = [
            np.stack([np.isin(terms, list(fold_terms)) for fold_terms in folds])
            for folds in term_lists
        ]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with bit ``i`` set if labeling function ``i`` fires."""
        matrix = self._terms.count_in(texts)
        votes = np.zeros(len(texts), np.int64)
        for bit, (lf, term_mask) in enumerate(
            zip(self.voters, self._listed, strict=True)
        ):
            counts = (
                matrix.counts
                * term_mask[_assign_folds(matrix, len(term_mask)), matrix.columns]
            )
            hits = np.bincount(matrix.rows, counts, len(texts))
            fires = hits >= np.maximum(lf.min_hits, lf.min_share * matrix.n_words)
            if lf.pattern:
                matches = pc.match_substring_regex(texts, lf.pattern).fill_null(False)
                fires |= matches.to_numpy(zero_copy_only=False)
            votes |= fires.astype(np.int64) << bit
        return votes

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack :meth:`vote` bitmasks into a 0/1 matrix with one column per labeling function."""
        return votes[:, None] >> np.arange(len(self.voters)) & 1


def _select_covering_terms(
    matrix: TermMatrix, toxic: np.ndarray, usable: np.ndarray, lengths
) -> list[int]:
    """Greedily select terms, scoring each on the toxic texts that are not yet covered.

    A term scores one point per occurrence in a toxic text, capped at three, and loses four per
    non-toxic text. Words that only co-occur with a selected term therefore add no gain. Ties go to
    the longest term.
    """
    rows = matrix.rows[usable]
    columns = matrix.columns[usable]
    scores = np.where(toxic[rows], np.minimum(matrix.counts[usable], 3), -4)
    selected, covered = [], np.zeros(len(toxic), bool)
    while len(rows):
        gains = np.bincount(columns, scores, len(lengths))
        if gains.max() < 5:
            break
        selected.append(int((lengths * (gains == gains.max())).argmax()))
        covered[rows[(columns == selected[-1]) & (scores > 0)]] = True
        uncovered = ~covered[rows]
        rows = rows[uncovered]
        columns = columns[uncovered]
        scores = scores[uncovered]
    return selected


def _find_candidate_terms(
    matrix: TermMatrix, toxic: np.ndarray, usable: np.ndarray
) -> np.ndarray:
    """Find terms in at least three toxic texts and at most a third as many non-toxic texts."""
    columns = matrix.columns[usable]
    in_toxic = toxic[matrix.rows[usable]]
    n_toxic = np.bincount(columns, in_toxic)
    n_clean = np.bincount(columns, ~in_toxic)
    return np.flatnonzero((n_toxic >= 3) & (n_toxic >= 3 * n_clean))


def mine_labeling_functions(
    terms: TermList, matrix: TermMatrix, labels: np.ndarray, n_folds: int = 7
) -> list[LabelingFunction]:
    """Mine labeling functions that separate toxic from non-toxic labelled texts.

    Short word and stem lists fire on a single match. The long list of all candidate words has lower
    precision, so it requires a high term density. So does a list of terms that also appear in
    non-toxic texts but are repeated only in toxic ones.

    Term lists are mined out-of-fold to avoid label leakage. Otherwise the functions would look
    perfectly accurate on the labelled texts, and the label model would treat an abstention as proof
    that a text is non-toxic.
    """
    is_stem = np.array([term.endswith(STEM_MARKER) for term in terms.terms], bool)[
        matrix.columns
    ]
    lengths = np.array(list(map(len, terms.terms)))
    toxic = labels > 0.5
    select_covering = partial(_select_covering_terms, lengths=lengths)
    folds = _assign_folds(matrix, n_folds)

    def mine_function(
        name: str, select_terms: Callable, usable: np.ndarray, **thresholds
    ) -> LabelingFunction:
        selections = (
            select_terms(matrix, toxic, usable & (folds != fold))
            for fold in range(n_folds)
        )
        term_lists = [
            [terms.terms[index] for index in selected] for selected in selections
        ]
        return LabelingFunction(name, terms_by_fold=term_lists, **thresholds)

    density_thresholds = {"min_hits": DENSE_HITS, "min_share": DENSE_SHARE}
    labeling_functions = [
        mine_function("mined words", select_covering, ~is_stem),
        mine_function("mined stems", select_covering, is_stem),
        mine_function(
            "suspect words", _find_candidate_terms, ~is_stem, **density_thresholds
        ),
        mine_function(
            "dense terms", select_covering, matrix.is_dense(), **density_thresholds
        ),
    ]
    return [lf for lf in labeling_functions if any(lf.terms_by_fold)]
