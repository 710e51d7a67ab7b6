"""Vectorised BPE merging of many words, in rounds over one flat array of symbols.

In each round, every word merges its best-ranked pair, with ties going to the leftmost. This matches the merge order
of a priority queue applied to a single word. Absorbed symbols and finished words are then removed from the array.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np

from panelwright.llm.batches import split_ranges_by_size, lengths_to_offsets

# Sentinel for a symbol that was merged into its left neighbour.
GONE = -1
WINDOW_SIZE = 128
SYMBOLS_PER_PASS = 2**17

_NO_PAIR = 2**31 - 1


class BpeMerger:
    """Merges adjacent symbols whose concatenation is in ``vocab`` (text to id), in descending order of ``scores``.

    A word needs one round per merge, so words longer than ``window`` symbols are merged in overlapping windows,
    which are stitched together at a shared piece. This does not change the result: a sequence of pieces is the
    encoding of its text if and only if every adjacent pair is the encoding of that pair's text.
    """

    def __init__(
        self,
        vocab: Mapping[str, int],
        scores: Sequence[float],
        window: int = WINDOW_SIZE,
    ) -> None:
        self._window = window
        self._stride = window - window // 4
        merge_rules = sorted(
            (vocab[text[:split_pos]] << 32 | vocab[text[split_pos:]], merged_id)
            for text, merged_id in vocab.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in vocab and text[split_pos:] in vocab
        )
        self._pairs = np.array(
            [*(pair_key for pair_key, _ in merge_rules), np.iinfo(np.int64).max]
        )
        self._wholes = np.array([merged_id for _, merged_id in merge_rules], np.int32)
        _, ranks = np.unique(-np.asarray(scores), return_inverse=True)
        self._ranks = np.append(ranks[self._wholes], _NO_PAIR).astype(np.int64)

    def merge(self, symbols: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Merge each word, returning each piece's id at its first symbol and ``GONE`` elsewhere."""
        excess_lengths = np.maximum(np.diff(word_offsets) - self._window, 0)
        window_counts = 1 + -(-excess_lengths // self._stride)
        starts = np.repeat(
            word_offsets[:-1], window_counts
        ) + self._stride * _positions_within_groups(window_counts)
        ends = np.minimum(
            starts + self._window, np.repeat(word_offsets[1:], window_counts)
        )
        is_whole_word = np.repeat(window_counts == 1, window_counts)

        merged = np.full(len(symbols), GONE, np.int32)
        for positions, _, pieces in self._in_passes(
            symbols, starts[is_whole_word], ends[is_whole_word]
        ):
            merged[positions] = pieces
        windows = (
            (int(positions[start]), pieces[start:end])
            for positions, offsets, pieces in self._in_passes(
                symbols, starts[~is_whole_word], ends[~is_whole_word]
            )
            for start, end in zip(offsets[:-1], offsets[1:])
        )
        for num_windows in window_counts[window_counts > 1]:
            self._join(symbols, (next(windows) for _ in range(num_windows)), merged)
        return merged

    def _in_passes(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge segments in size-limited batches, yielding symbol positions, segment offsets and pieces."""
        for batch_start, batch_end in split_ranges_by_size(
            ends - starts, SYMBOLS_PER_PASS
        ):
            sizes = ends[batch_start:batch_end] - starts[batch_start:batch_end]
            positions = np.repeat(
                starts[batch_start:batch_end], sizes
            ) + _positions_within_groups(sizes)
            yield positions, lengths_to_offsets(sizes), self._rounds(
                symbols[positions], sizes[sizes > 0]
            )

    def _rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        pieces = symbols.copy()
        positions = np.arange(len(symbols))
        no_pair = len(self._wholes)
        pair_indices = np.append(self._find(symbols[:-1], symbols[1:]), no_pair)
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            pair_indices[offsets[1:] - 1] = no_pair
            best_merges = np.minimum.reduceat(
                self._ranks[pair_indices] << 32 | np.arange(len(pair_indices)),
                offsets[:-1],
            )
            has_merge = best_merges >> 32 < _NO_PAIR
            left = best_merges[has_merge] & 0xFFFFFFFF
            merged_ids = self._wholes[pair_indices[left]]
            # A neighbour across a word boundary produces an invalid pair, cleared at the start of the next round.
            pair_indices[left] = self._find(
                merged_ids, pieces[positions.take(left + 2, mode="clip")]
            )
            pair_indices[left - 1] = self._find(pieces[positions[left - 1]], merged_ids)
            pieces[positions[left]], pieces[positions[left + 1]] = merged_ids, GONE
            is_active = np.repeat(has_merge, sizes)
            is_active[left + 1] = False
            positions = positions[is_active]
            pair_indices = pair_indices[is_active]
            sizes = sizes[has_merge] - 1
        return pieces

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or one past the last index if it is not found."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, indices, len(self._wholes))

    def _join(
        self,
        symbols: np.ndarray,
        windows: Iterator[tuple[int, np.ndarray]],
        merged: np.ndarray,
    ) -> None:
        """Stitch one word's windows into ``merged``, each from the first piece it shares with the output so far.

        In a run such as ``aaaa``, a window can be misaligned throughout. It is then re-merged from the start
        of an earlier piece. The result is cached because such runs are repetitive.
        """

        @lru_cache(self._window)
        def remerge_segment(segment: bytes) -> np.ndarray:
            word = np.frombuffer(segment, symbols.dtype)
            return self._rounds(word, np.array([len(word)]))

        word_start, pieces = next(windows)
        merged[word_start : word_start + len(pieces)] = pieces
        for start, pieces in windows:
            end, lookback = start + len(pieces), 1
            while (
                not (
                    is_shared := (pieces == merged[start:end]) & (pieces != GONE)
                ).any()
                and start > word_start
            ):
                start = max(start - lookback, word_start)
                lookback = 2 * lookback
                while merged[start] == GONE:
                    start -= 1
                pieces = remerge_segment(symbols[start:end].tobytes())
            splice_index = is_shared.argmax()
            merged[start + splice_index : end] = pieces[splice_index:]


def _positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive groups of the given sizes."""
    offsets = lengths_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
