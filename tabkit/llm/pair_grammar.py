"""Re-Pair compression: replace frequent pairs in a sequence of ids with new symbols.

Based on Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000), which replaces one pair
at a time. This version replaces many per pass and prefers the more frequent pair when two overlap.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

# A rule costs three integers to store and saves one per occurrence.
MIN_PAIR_COUNT = 4
MAX_PASSES = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """Symbol `n_terminals + i` expands to (`left[i]`, `right[i]`) and spans `lengths[i]` ids."""

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in [start, stop), expanding only symbols that overlap the range."""
        sizes = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        offsets = np.cumulative_sum(sizes[self.sequence], include_initial=True)
        start = max(start, 0)
        stop = min(stop, offsets[-1])
        ids = np.empty(max(stop - start, 0), np.uint32)
        if not len(ids):
            return ids
        symbol_slice = slice(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
        )
        symbols = self.sequence[symbol_slice]
        positions = offsets[symbol_slice] - start
        while len(symbols):
            is_terminal = symbols < self.n_terminals
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            ids[positions[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[nonterminal_idx].astype(np.intp) - self.n_terminals
            positions = positions[nonterminal_idx]
            left, right = self.left[rules], self.right[rules]
            right_starts = positions + sizes[left]
            left_in_range = right_starts > 0
            right_in_range = right_starts < len(ids)
            symbols = np.concatenate([left[left_in_range], right[right_in_range]])
            positions = np.concatenate(
                [positions[left_in_range], right_starts[right_in_range]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Replace pairs until none occurs MIN_PAIR_COUNT times, for at most MAX_PASSES passes."""
    sequence = ids.astype(np.uint32)
    n_terminals = int(sequence.max(initial=0)) + 1
    sizes = np.ones(n_terminals, np.uint32)
    rules = np.empty(0, np.int64)
    # Mark where frequent pairs may start. A rare pair stays rare until one of its symbols changes.
    is_candidate = np.ones(len(sequence), bool)
    for _ in range(MAX_PASSES):
        positions = np.flatnonzero(is_candidate[:-1])
        pairs = sequence[positions].astype(np.int64) << 32 | sequence[1:][positions]
        frequent_pairs = _frequent_pairs(pairs)
        if not len(frequent_pairs):
            break
        ranks = pd.Index(frequent_pairs).get_indexer(pairs)
        matched_idx = np.flatnonzero(ranks >= 0)
        positions = positions[matched_idx]
        ranks = ranks[matched_idx]
        is_candidate = np.zeros(len(sequence), bool)
        is_candidate[positions] = True
        selected_idx = _non_overlapping_mask(positions, ranks)
        is_repeated = (
            np.bincount(ranks[selected_idx], minlength=len(frequent_pairs)) >= 2
        )
        selected_idx = selected_idx[is_repeated[ranks[selected_idx]]]
        replace_positions = positions[selected_idx]

        sequence[replace_positions] = (len(sizes) + np.cumsum(is_repeated) - 1)[
            ranks[selected_idx]
        ]
        new_rules = frequent_pairs[is_repeated]
        rules = np.concatenate([rules, new_rules])
        sizes = np.concatenate(
            [sizes, sizes[new_rules >> 32] + sizes[new_rules & 0xFFFFFFFF]]
        )
        is_candidate[replace_positions] = is_candidate[replace_positions - 1] = True
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[replace_positions + 1] = False
        sequence = sequence[keep_mask]
        is_candidate = is_candidate[keep_mask]
    left = (rules >> 32).astype(np.uint32)
    right = rules.astype(np.uint32)
    return Grammar(n_terminals, left, right, sizes[n_terminals:], sequence)


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return pairs that occur at least MIN_PAIR_COUNT times, sorted by ascending frequency.

    Ties are broken by hash so that a repeated passage shrinks by about a third per pass.
    """
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_COUNT - 1
    repeats = sorted_pairs[np.flatnonzero(sorted_pairs[lag:] == sorted_pairs[:-lag])]
    run_starts = np.flatnonzero(np.diff(repeats, prepend=-1))
    unique_pairs = repeats[run_starts]
    counts = np.diff(run_starts, append=len(repeats))
    hashes = (unique_pairs.view(np.uint64) * _HASH_MULTIPLIER >> 32).view(np.int64)
    return unique_pairs[np.argsort(counts << 32 | hashes)]


def _non_overlapping_mask(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the indices of pairs that do not overlap a higher-ranked pair.

    In a run of one repeated symbol, every other pair is selected.
    """
    overlaps_next = np.diff(positions) == 1
    rank_diff = np.diff(ranks)
    is_outranked = np.append(overlaps_next & (rank_diff > 0), False) | np.append(
        False, overlaps_next & (rank_diff < 0)
    )
    peak_idx = np.flatnonzero(~is_outranked)
    peak_positions = positions[peak_idx]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(peak_positions, prepend=-2) > 1, peak_positions, 0)
    )
    return peak_idx[(peak_positions - run_starts) & 1 == 0]
