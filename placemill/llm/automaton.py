"""A weighted backoff automaton, and its traversal inside a task.

The construction follows Allauzen, Mohri and Roark, "Generalized algorithms for constructing
statistical language models" (2003).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

_ROOT = 0

# The input is cut into stretches of this many tokens, which advance side by side.
_SEGMENT_LENGTH = 128


class NGrams(NamedTuple):
    """The known n-grams of one order above the first.

    ``history`` and ``suffix`` point to the n-gram one order below that lacks the last or the first
    token. ``followers`` is the number of different tokens that were seen after the n-gram.
    """

    history: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    count: np.ndarray
    followers: np.ndarray


@dataclass(frozen=True)
class Automaton:
    """Every n-gram is an arc, and below the highest order also the state that the arc leads to.

    The root is the empty history and has an arc for every token. Any other state has a failure arc
    to its suffix, which is taken only if the state has no arc for the next token. All weights are
    log10 probabilities.
    """

    order: int
    n_tokens: int
    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def compile(
        cls,
        unigrams: np.ndarray,
        count: np.ndarray,
        followers: np.ndarray,
        higher: list[NGrams],
        discount: float,
    ) -> "Automaton":
        """Smooth counts into weights, given each token's probability, count and followers.

        Each n-gram gives up the discount D, and a history passes what is given up to its suffix:
        P(w | h) = (c(hw) - D) / c(h) + D * followers(h) / c(h) * P(w | suffix of h).
        """

        def given_up(count: np.ndarray, followers: np.ndarray) -> np.ndarray:
            return np.where(
                followers > 0, discount * followers / np.maximum(count, 1), 1
            )

        n_tokens = len(unigrams)
        labels = [np.arange(n_tokens)]
        chances = [unigrams]
        suffixes = [np.full(n_tokens, _ROOT)]
        passed_on = [given_up(count, followers)]
        first_state = _ROOT + 1
        for grams in higher:
            labels.append((first_state + grams.history) * n_tokens + grams.token)
            backed_off = passed_on[-1][grams.history] * chances[-1][grams.suffix]
            chances.append((grams.count - discount) / count[grams.history] + backed_off)
            suffixes.append(first_state + grams.suffix)
            passed_on.append(given_up(grams.count, grams.followers))
            first_state, count = first_state + len(count), grams.count
        return cls(
            order=len(higher) + 1,
            n_tokens=n_tokens,
            arcs=pd.Index(np.concatenate(labels)),
            arc_weight=np.log10(np.concatenate(chances)),
            arc_target=np.concatenate(
                [np.arange(_ROOT + 1, first_state), suffixes[-1]]
            ),
            failure_weight=np.log10(np.concatenate([[1.0], *passed_on[:-1]])),
            failure_target=np.concatenate([[_ROOT], *suffixes[:-1]]),
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """The weight gathered on the way to each token, going from left to right.

        A state remembers at most ``order - 1`` tokens. A stretch that starts at the root that many
        tokens early is therefore in the very state that a single traversal would carry into it.
        """
        lead = self.order - 1
        starts = np.arange(0, len(tokens), _SEGMENT_LENGTH)
        states = np.full(len(starts), _ROOT)
        weights = np.zeros(len(tokens))
        for step in range(-lead, _SEGMENT_LENGTH):
            waiting = np.flatnonzero(
                (starts + step >= 0) & (starts + step < len(tokens))
            )
            while len(waiting):
                at = starts[waiting] + step
                state = states[waiting]
                arc = self.arcs.get_indexer(state * self.n_tokens + tokens[at])
                weight = self.arc_weight[arc]
                target = self.arc_target[arc]
                fails = arc < 0
                weight[fails] = self.failure_weight[state[fails]]
                target[fails] = self.failure_target[state[fails]]
                if step >= 0:
                    weights[at] += weight
                states[waiting], waiting = target, waiting[fails]
        return weights
