"""A weighted lexicon of words and stems associated with toxic text.

An insult can have many inflected forms, each too rare to learn from the labels. Counts are
therefore aggregated over every word prefix, and the lexicon is the cut through the prefix tree
that best explains the labels, with a fixed penalty per entry (the tree cut model of Li and Abe).
A stem then also scores forms that do not appear in the labelled data.
"""

from dataclasses import dataclass

import numpy as np

from tallyframe.llm.arrays import run_start_mask
from tallyframe.llm.segments import maximal_segments
from tallyframe.llm.words import Words, lowercase_vocabulary

_WORD_END = b" "
# A stem's toxic-to-clean frequency ratio must significantly exceed this value. A weak association
# only reflects a language or topic bias in the toxic examples.
_STEM_LIKELIHOOD_RATIO_THRESHOLD = 4


def word_tokens(words: Words) -> np.ndarray:
    """Return the lowercase vocabulary with end-of-word markers, to distinguish words from stems."""
    return np.char.add(np.array(lowercase_vocabulary(words), bytes), _WORD_END)


def _likelihood_ratio_statistic(
    counts: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return each row's G-test statistic, or 0 if its toxic count is no higher than expected."""
    expected = counts.sum(axis=1, keepdims=True) * class_weights / class_weights.sum()
    ratios = np.divide(counts, expected, out=np.ones(counts.shape), where=counts > 0)
    return 2 * (counts * np.log(ratios)).sum(axis=1) * (ratios[:, 1] > 1)


def _class_shares(totals: np.ndarray) -> np.ndarray:
    return (totals + 1) / (totals + 1).sum()


def token_gains(
    tokens: np.ndarray, counts: np.ndarray, totals: np.ndarray, price: float
) -> np.ndarray:
    """Return each token's gain as a lexicon entry. Only positive gains affect the lexicon."""
    class_shares = _class_shares(totals)
    is_strongly_toxic = (
        _likelihood_ratio_statistic(
            counts, class_shares * [1, _STEM_LIKELIHOOD_RATIO_THRESHOLD]
        )
        > price
    )
    is_eligible = np.char.endswith(tokens, _WORD_END) | is_strongly_toxic
    return (_likelihood_ratio_statistic(counts, class_shares) - price) * is_eligible


def _select_prefix_free_tokens(tokens: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Return the indices of the prefix-free subset of sorted tokens with the highest total gain.

    A stem replaces its longer forms only if its gain strictly exceeds their combined gain.
    """
    selected: list[int] = []
    for index in np.flatnonzero(gains > 0)[::-1]:
        subtree_start = len(selected)
        while subtree_start and tokens[selected[subtree_start - 1]].startswith(
            tokens[index]
        ):
            subtree_start -= 1
        if gains[index] > gains[selected[subtree_start:]].sum():
            selected[subtree_start:] = [index]
    return np.array(selected[::-1], int)


@dataclass(frozen=True)
class Lexicon:
    """Sorted toxic words and stems with their log-odds, plus a final default for all other words.

    The default is always negative, so length alone cannot increase a segment's score.
    """

    tokens: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        prior: float,
        price: float,
    ) -> "Lexicon":
        """Fit on the clean and toxic counts of sorted tokens. `price` is the penalty per entry."""
        selected = _select_prefix_free_tokens(
            tokens, token_gains(tokens, counts, totals, price)
        )
        contingency_table = np.vstack(
            [counts[selected], totals - counts[selected].sum(axis=0)]
        )
        # Scale the prior by class size so that smoothing favours neither class.
        posterior = contingency_table + prior * _class_shares(totals)
        clean_log_probs, toxic_log_probs = np.log(posterior / posterior.sum(axis=0)).T
        return cls(tokens[selected], toxic_log_probs - clean_log_probs)

    def scan(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Return the maximal-scoring segments of each text, using word offsets."""
        query_tokens = word_tokens(words)
        indices = np.searchsorted(self.tokens, query_tokens, "right") - 1
        indices[
            ~np.char.startswith(query_tokens, np.append(self.tokens, b"")[indices])
        ] = -1
        # Consecutive repeats of a word add no evidence.
        is_run_start = run_start_mask(words.codes) | run_start_mask(words.owners())
        scores = self.log_odds[indices][words.codes] * is_run_start
        return [
            maximal_segments(doc_scores)
            for doc_scores in np.split(scores, words.bounds[1:-1])
        ]
