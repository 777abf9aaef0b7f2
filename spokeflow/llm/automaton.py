"""An Aho-Corasick automaton over word IDs, stored in flat arrays.

Based on Aho and Corasick, "Efficient String Matching" (1975). With one symbol per word and no pointers, it uses
less than a tenth of the memory of a character trie, so much larger benchmarks fit in memory.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from spokeflow.llm.texts import lengths_to_bounds, bounds_to_parent_indices

UNKNOWN_SYMBOL = -1
_ROOT = 0
_SYMBOL_BITS = 32
_LANE_SYMBOLS = 64


@dataclass(frozen=True)
class Automaton:
    """A multi-pattern matcher. States are numbered breadth-first, and each array has one entry per state.

    Attributes:
        edges: The parent state and incoming symbol, packed into one integer. Sorted to allow binary search.
        depths: The number of symbols the state has matched.
        failures: The failure link, which points to the state of the longest proper suffix.
        outputs: The final state of the longest pattern ending at this state, or the root if there is none.
    """

    edges: np.ndarray
    depths: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Build the automaton for the patterns `symbols[start:start + length]`; return it and their final states."""
        final_states = np.full(len(starts), _ROOT)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            level, inverse = np.unique(
                _encode_edges(
                    final_states[is_active], symbols[starts[is_active] + depth]
                ),
                return_inverse=True,
            )
            final_states[is_active] = sum(map(len, levels)) + inverse
            levels.append(level)
        bounds = lengths_to_bounds([len(level) for level in levels])
        depths = bounds_to_parent_indices(bounds).astype(
            np.min_scalar_type(len(levels))
        )
        failures, outputs = np.full((2, bounds[-1]), _ROOT, np.int32)
        automaton = cls(np.concatenate(levels), depths, failures, outputs)

        outputs[final_states] = final_states
        for level in (slice(*level_bounds) for level_bounds in pairwise(bounds[2:])):
            parents, last_symbols = np.divmod(automaton.edges[level], 1 << _SYMBOL_BITS)
            failures[level] = automaton.step(failures[parents], last_symbols)
            outputs[level] = np.where(
                outputs[level] == _ROOT, outputs[failures[level]], outputs[level]
            )
        return automaton, final_states

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol pair, following failure links as needed."""
        next_states = np.full(len(states), _ROOT)
        pending = np.flatnonzero(symbols != UNKNOWN_SYMBOL)
        states = states[pending]
        while len(pending):
            edge_keys = _encode_edges(states, symbols[pending])
            candidates = np.searchsorted(self.edges, edge_keys, "right") - 1
            found = self.edges[candidates] == edge_keys
            next_states[pending[found]] = candidates[found]
            needs_fallback = ~found & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset and final state of every pattern match, sorted by end offset."""
        patterns = self.outputs[self._states_along(symbols)]
        match_arrays = [
            np.stack(
                [np.flatnonzero(patterns != _ROOT) + 1, patterns[patterns != _ROOT]]
            )
        ]
        while match_arrays[-1].size:
            ends, matched_states = match_arrays[-1]
            suffix_states = self.outputs[self.failures[matched_states]]
            match_arrays.append(
                np.stack([ends, suffix_states])[:, suffix_states != _ROOT]
            )
        ends, states = np.hstack(match_arrays)
        order = np.argsort(ends, kind="stable")
        return ends[order], states[order]

    def _states_along(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        Lookback is bounded by the longest pattern, so the scan can be vectorized across overlapping windows (lanes).
        """
        overlap = int(self.depths[-1])
        padded = np.pad(
            symbols, (overlap, _LANE_SYMBOLS), constant_values=UNKNOWN_SYMBOL
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_SYMBOLS
        )[::_LANE_SYMBOLS]
        states_by_step = [np.full(len(lanes), _ROOT)]
        for column in np.ascontiguousarray(lanes.T):
            states_by_step.append(self.step(states_by_step[-1], column))
        return np.stack(states_by_step[-_LANE_SYMBOLS:], axis=1).ravel()[: len(symbols)]


def _encode_edges(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << _SYMBOL_BITS | symbols
