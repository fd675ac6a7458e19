"""Ragged arrays: variable-length sequences stored in one NumPy array for vectorized batch processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays use about 20 times the memory of the input text, so tasks process it in chunks of this size.
CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Texts and words are rows of UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: Sequence[bytes]) -> "Ragged":
        return cls(
            np.frombuffer(b"".join(strings), np.uint8),
            lengths_to_offsets([len(string) for string in strings]),
        )

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> "Ragged":
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Convert an Arrow list array, or a string or binary array whose bytes are interpreted as ``dtype``."""
        if pa.types.is_list(array.type):
            lengths = array.value_lengths().fill_null(0).to_numpy()
            return cls(
                array.flatten().to_numpy().astype(dtype), lengths_to_offsets(lengths)
            )
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def chunks(self) -> Iterator["Ragged"]:
        """Yield one or more chunks of whole rows, each no larger than ``CHUNK_BYTES`` plus one row."""
        chunk_ids = self.offsets[:-1] * self.values.itemsize // CHUNK_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(self)]
        ):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.from_arrow(self.to_binary().take(indices), self.values.dtype)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the row of ``table`` at that index."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the ``weights`` indexed by each row's values."""
        return np.diff(lengths_to_offsets(weights[self.values])[self.offsets])

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_arrow(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding each row's bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_bytes(self) -> list[bytes]:
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def to_list(self, value_type: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values, value_type)
        )
