"""Vectorized byte-pair encoding (BPE) merges over a batch of sequences, applying one rank per sequence per pass."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from seamline.llm.ragged import Ragged, lengths_to_offsets

TOKEN_ID = np.dtype("<u4")

# End-of-sequence sentinel used while merging. Pairs containing it have no rank, so merges never cross sequences.
_END = 2**31 - 1
_UNRANKED = 2**32 - 1

# Long sequences are split about every PART_SYMBOLS symbols, at points chosen by merging a CONTEXT_SYMBOLS window.
PART_SYMBOLS = 128
CONTEXT_SYMBOLS = 32


@dataclass(frozen=True)
class Merges:
    """A BPE merge table: the pairs in rank order, the token each produces, and each token's size in symbols."""

    pairs: pd.Index
    results: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build a merge table from ``(left, right, result)`` ids in rank order.

        All occurrences of a pair are merged at once. This is equivalent to merging them one by one as long as
        no merge produces a token that an earlier rank uses, so rules that violate this are rejected.
        """
        used_tokens: set[int] = set()
        sizes = [1] * (1 + max(map(max, rules), default=0))
        for left, right, result in rules:
            used_tokens.update((left, right))
            if result in used_tokens:
                raise ValueError(
                    f"Token {result} is used by a merge that ranks before the one that makes it"
                )
            sizes[result] = sizes[left] + sizes[right]
        left, right, results = np.array(rules, TOKEN_ID).reshape(-1, 3).T
        return cls(
            pd.Index(_encode_pair_keys(left, right)),
            results.copy(),
            np.array([*sizes, 1], np.int32),
        )

    def apply(self, sequences: Ragged) -> Ragged:
        """Apply merges until no sequence contains a ranked pair.

        A sequence needs one pass per rank that occurs in it, and a long text without spaces has thousands. Such
        sequences are therefore merged in parts, which produces the same tokens.
        """
        is_long = sequences.lengths > 2 * PART_SYMBOLS
        if not is_long.any():
            return self._rank_by_rank(sequences)
        short_rows = np.flatnonzero(~is_long)
        long_rows = np.flatnonzero(is_long)
        merged = [
            self._rank_by_rank(sequences.take(short_rows)),
            self._in_parts(sequences.take(long_rows)),
        ]
        return Ragged.concatenate(merged).take(
            np.argsort(np.concatenate([short_rows, long_rows]))
        )

    def _in_parts(self, sequences: Ragged) -> Ragged:
        """Split at likely token boundaries, merge the parts as a batch, and validate every split.

        Whether a merge crosses the boundary between two tokens depends only on those tokens. A split is therefore
        valid if the tokens on either side are the pair that its context window left unmerged. Invalid splits are
        dropped, with more of their neighbours on each retry, since in a run such as ``aaaa`` one shifts all the others.
        """
        splits, expected_pairs = self._likely_borders(sequences)
        radius = 0
        while True:
            part_offsets = np.union1d(sequences.offsets, splits)
            parts = self._rank_by_rank(Ragged(sequences.values, part_offsets))
            boundaries = parts.offsets[np.searchsorted(part_offsets, splits)]
            is_invalid = (
                _encode_pair_keys(
                    parts.values[boundaries - 1], parts.values[boundaries]
                )
                != expected_pairs
            )
            if not is_invalid.any():
                return Ragged(
                    parts.values,
                    parts.offsets[np.searchsorted(part_offsets, sequences.offsets)],
                )
            keep_mask = ~_dilate_mask(is_invalid, radius)
            splits = splits[keep_mask]
            expected_pairs = expected_pairs[keep_mask]
            radius = 8 * radius + 1

    def _likely_borders(self, sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the middle token boundary of each context window that has one, and the key of the pair spanning it."""
        starts = np.arange(PART_SYMBOLS, len(sequences.values), PART_SYMBOLS)
        sequence_ends = sequences.offsets[
            np.searchsorted(sequences.offsets, starts, side="right")
        ]
        starts = starts[starts + CONTEXT_SYMBOLS <= sequence_ends]
        symbols = sequences.values[
            np.add.outer(starts, np.arange(CONTEXT_SYMBOLS)).ravel()
        ]
        contexts = self._rank_by_rank(
            Ragged(symbols, CONTEXT_SYMBOLS * np.arange(len(starts) + 1))
        )

        has_boundary = contexts.lengths > 1
        midpoints = (contexts.offsets[:-1] + contexts.lengths // 2)[has_boundary]
        symbol_offsets = (
            lengths_to_offsets(self.sizes.take(contexts.values, mode="clip"))[midpoints]
            % CONTEXT_SYMBOLS
        )
        return starts[has_boundary] + symbol_offsets, _encode_pair_keys(
            contexts.values[midpoints - 1], contexts.values[midpoints]
        )

    def _rank_by_rank(self, sequences: Ragged) -> Ragged:
        """Repeatedly merge all occurrences of each sequence's lowest-ranked pair.

        Finished sequences are removed from the arrays, and only pairs adjacent to a merge are looked up again.
        """
        symbols = np.insert(sequences.values, sequences.offsets[1:], _END)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active_rows = np.arange(len(sequences))
        lengths = sequences.lengths + 1
        finished_rows, finished = [], []
        while len(active_rows):
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            is_done = min_ranks == _UNRANKED
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _UNRANKED
            finished_symbols = symbols[~keep_mask]
            finished_rows.append(active_rows[is_done])
            finished.append(
                Ragged(
                    finished_symbols[finished_symbols != _END],
                    lengths_to_offsets(lengths[is_done] - 1),
                )
            )

            merge_positions = _leftmost_first(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            keep_mask[merge_positions + 1] = False
            symbols[merge_positions] = self.results[ranks[merge_positions]]
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_positions] = True
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            new_positions = np.flatnonzero(is_new[keep_indices])
            stale_positions = np.concatenate([new_positions - 1, new_positions])
            ranks[stale_positions] = self._ranks(
                symbols[stale_positions], symbols[stale_positions + 1]
            )
            active_rows = active_rows[~is_done]
            lengths = np.diff(np.flatnonzero(symbols == _END), prepend=-1)
        if not finished:
            return sequences
        return Ragged.concatenate(finished).take(
            np.argsort(np.concatenate(finished_rows))
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. The -1 for an unknown pair wraps around to ``_UNRANKED``."""
        return self.pairs.get_indexer(_encode_pair_keys(left, right)).astype(np.uint32)


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _dilate_mask(mask: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of the positions within ``radius`` of a true value."""
    true_indices = np.flatnonzero(mask)
    positions = np.arange(len(mask))
    return np.searchsorted(true_indices, positions - radius) < np.searchsorted(
        true_indices, positions + radius, side="right"
    )


def _leftmost_first(places: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping the first, third and so on."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) == 1, 0, places)
    )
    return places[(places - run_starts) & 1 == 0]
