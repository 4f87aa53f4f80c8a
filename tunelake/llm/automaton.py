"""A generalised suffix automaton (Blumer et al., 1985) over sequences of token ids."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from tunelake.llm.arrays import lookup_sorted

# Out-of-vocabulary token id. Reading it resets the current match.
UNKNOWN = -1
# Tokens processed per vectorised lane after its warm-up. All lanes of a stream advance in lockstep.
_LANE_TOKENS = 32
_TOKEN_BITS = 32


class SuffixAutomaton:
    """Recognises every substring of the input sequences, with at most two states and three transitions per token."""

    def __init__(self, sequences: Iterable[list[int]]):
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths = [-1], [0]

        def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            lengths.append(length)
            return len(transitions) - 1

        def get_or_clone_target(state: int, token: int) -> int:
            """Return the state whose longest string is that of `state` plus `token`, cloning the target if needed."""
            target = transitions[state][token]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = add_state(
                lengths[state] + 1, suffix_links[target], dict(transitions[target])
            )
            suffix_links[target] = clone
            while state >= 0 and transitions[state].get(token) == target:
                transitions[state][token] = clone
                state = suffix_links[state]
            return clone

        def extend(state: int, token: int) -> int:
            new_state = add_state(lengths[state] + 1, 0, {})
            while state >= 0 and token not in transitions[state]:
                transitions[state][token] = new_state
                state = suffix_links[state]
            if state >= 0:
                suffix_links[new_state] = get_or_clone_target(state, token)
            return new_state

        for sequence in sequences:
            last = 0
            for token in sequence:
                last = (
                    get_or_clone_target(last, token)
                    if token in transitions[last]
                    else extend(last, token)
                )

        keys = np.fromiter(
            (
                state << _TOKEN_BITS | token
                for state, outgoing in enumerate(transitions)
                for token in outgoing
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int32,
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._targets = targets[order]
        self._links = np.maximum(np.array(suffix_links, np.int32), 0)
        self._lengths = np.array(lengths, np.int32)

    def _read(
        self, states: np.ndarray, match_lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Advance each lane by one token in place, following suffix links until a transition or the root is reached."""
        is_unknown = tokens == UNKNOWN
        states[is_unknown], match_lengths[is_unknown] = 0, 0
        lanes = np.flatnonzero(~is_unknown)
        while len(lanes):
            transition_idx, found = lookup_sorted(
                self._keys, states[lanes] << _TOKEN_BITS | tokens[lanes]
            )
            advanced_lanes = lanes[found]
            lanes = lanes[~found & (states[lanes] > 0)]
            states[advanced_lanes] = self._targets[transition_idx[found]]
            match_lengths[advanced_lanes] += 1
            states[lanes] = self._links[states[lanes]]
            match_lengths[lanes] = self._lengths[states[lanes]]

    def stream(self, tokens: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        The stream is split into vectorised lanes, each starting `horizon` tokens early. Lengths up to `horizon` are
        exact; longer matches are reported with a length of at least `horizon`.
        """
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.full(horizon + num_lanes * _LANE_TOKENS, UNKNOWN, np.int64)
        padded[horizon : horizon + len(tokens)] = tokens
        current = np.zeros((2, num_lanes), np.int64)
        trace = np.zeros((2, num_lanes, _LANE_TOKENS), np.int64)
        for step in range(horizon + _LANE_TOKENS):
            self._read(*current, padded[step::_LANE_TOKENS][:num_lanes])
            if step >= horizon:
                trace[:, :, step - horizon] = current
        states, match_lengths = trace.reshape(2, -1)[:, : len(tokens)]
        return states, match_lengths

    def shorten(self, states: np.ndarray, length: int) -> np.ndarray:
        """Return the state for the last `length` tokens of each match.

        Matches must be at least `length` tokens long. Equal suffixes map to the same state.
        """
        states, active = states.copy(), np.arange(len(states))
        while len(
            active := active[self._lengths[self._links[states[active]]] >= length]
        ):
            states[active] = self._links[states[active]]
        return states
