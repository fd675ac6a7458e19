"""A minimal acyclic finite-state transducer from words to token ids, stored in flat, memory-mappable arrays."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np

from seamline.llm.merging import TOKEN_ID
from seamline.llm.ragged import Ragged, lengths_to_offsets

# An arc label is either a byte or this end-of-word marker.
_WORD_END = 256
_NUM_LABELS = 257

# File layout: five lengths, then five arrays of these dtypes, widest first to keep them all aligned.
_FILE_DTYPES = tuple(map(np.dtype, ("<i8", "<i8", "<i8", "<i4", TOKEN_ID)))

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


@dataclass(frozen=True)
class Transducer:
    """Arc ``i`` has the key ``state * 257 + label``, leads to ``targets[i]`` and emits ``outputs`` row ``emits[i]``.

    The keys are sorted. States are numbered in post-order, so the start state is last.
    """

    keys: np.ndarray
    targets: np.ndarray
    emits: np.ndarray
    outputs: Ragged

    @classmethod
    def compile(cls, word_to_ids: Mapping[bytes, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps exactly these words to their token ids.

        Each id is emitted on the first arc where it is common to all remaining words. States with identical
        arcs are then merged, so words share suffixes as well as prefixes.
        """
        states: dict[tuple, int] = {}
        outputs: dict[tuple[int, ...], int] = {(): 0}

        def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
            arcs = []
            for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
                branch = list(group)
                shared_prefix = commonprefix([ids for _, ids in branch])
                target = build_state(
                    [] if label == _WORD_END else branch, depth + 1, len(shared_prefix)
                )
                arcs.append(
                    (
                        label,
                        target,
                        outputs.setdefault(shared_prefix[num_emitted:], len(outputs)),
                    )
                )
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted(
                ((*word, _WORD_END), tuple(ids)) for word, ids in word_to_ids.items()
            ),
            0,
            0,
        )
        rows = [
            (state * _NUM_LABELS + label, *rest)
            for arcs, state in states.items()
            for label, *rest in arcs
        ]
        keys, targets, emits = np.array(rows, np.int64).reshape(-1, 3).T.copy()
        return cls(
            keys,
            targets,
            emits.astype(np.int32),
            Ragged.of_rows(list(outputs), TOKEN_ID),
        )

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        """Memory-map a file in the ``to_bytes`` format, so that all workers on a machine share one copy."""
        data = np.asarray(np.memmap(path, np.uint8, mode="r"))
        header_size = 8 * len(_FILE_DTYPES)
        sizes = data[:header_size].view("<i8") * [
            dtype.itemsize for dtype in _FILE_DTYPES
        ]
        parts = Ragged(data[header_size:], lengths_to_offsets(sizes))
        keys, targets, offsets, emits, ids = (
            part.view(dtype) for part, dtype in zip(parts, _FILE_DTYPES)
        )
        return cls(keys, targets, emits, Ragged(ids, offsets))

    def to_bytes(self) -> bytes:
        arrays = (
            self.keys,
            self.targets,
            self.outputs.offsets,
            self.emits,
            self.outputs.values,
        )
        header = np.array([len(array) for array in arrays], "<i8").tobytes()
        return header + b"".join(
            array.astype(dtype).tobytes() for array, dtype in zip(arrays, _FILE_DTYPES)
        )

    @property
    def states(self) -> int:
        return int(self.keys[-1]) // _NUM_LABELS + 1 if len(self.keys) else 1

    def translate(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of known words and each word's token ids (empty if unknown).

        The lookup is vectorized, advancing all words one byte per iteration.
        """
        labels = np.insert(words.values.astype(np.int16), words.offsets[1:], _WORD_END)
        emissions = Ragged(
            np.zeros(len(labels), np.int32), lengths_to_offsets(words.lengths + 1)
        )
        accepted = np.zeros(len(labels), bool)
        positions = emissions.offsets[:-1]
        states = np.full(len(words), self.states - 1)
        while len(positions) and len(self.keys):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            found = self.keys[arcs] == lookup_keys
            positions, arcs = positions[found], arcs[found]
            emissions.values[positions] = self.emits[arcs]
            is_word_end = labels[positions] == _WORD_END
            accepted[positions[is_word_end]] = True
            positions = positions[~is_word_end] + 1
            states = self.targets[arcs[~is_word_end]]
        is_known = accepted[emissions.offsets[1:] - 1]
        emissions.values[~np.repeat(is_known, emissions.lengths)] = 0
        return is_known, emissions.expand(self.outputs)
