"""Executor-side array utilities: ragged arrays, runs of equal values, and 64-bit hashing."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values, self.offsets = values, offsets

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Reinterpret the bytes of a string or binary column as ``dtype``. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def cut_from(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        return cls(values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    @classmethod
    def stacked(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ragged arrays, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray | slice) -> RaggedArray:
        return RaggedArray.cut_from(
            self.values,
            self.offsets[:-1][rows],
            self.offsets[1:][rows] - self.offsets[:-1][rows],
        )

    def keep(self, wanted: np.ndarray) -> RaggedArray:
        """Filter values by the boolean mask ``wanted``, preserving the number of rows."""
        return RaggedArray(
            self.values[wanted], lengths_to_offsets(wanted)[self.offsets]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which must align with ``self.values``, by row. Unsigned sums wrap on overflow."""
        cumulative = np.cumsum(values)
        return np.diff(
            np.concatenate([np.zeros(1, cumulative.dtype), cumulative])[self.offsets]
        )

    def as_sets(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return RaggedArray(values, self.offsets).keep(is_run_start(values, self.owners))

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow ``list<struct>`` column from list offsets and field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def excerpts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges from ``data`` into a binary column."""
    return pa.array(
        [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return the sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][gaps]]), np.concatenate(
        [ends[:-1][gaps], ends[-1:]]
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first position and every position where any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def distinct(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, in ascending order, and the dictionary code of every value."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return np.flatnonzero(is_run_start(np.maximum.accumulate(codes))), codes


def find_matching_indices(
    sorted_values: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probes`` and ``sorted_values`` of all pairs of equal values."""
    starts = np.searchsorted(sorted_values, probes)
    counts = np.searchsorted(sorted_values, probes, side="right") - starts
    return np.repeat(np.arange(len(probes)), counts), ranges(starts, counts)


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` when its last element is excluded."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    ]


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).to_numpy().astype(np.int64)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    weight_fn: Callable[[pa.Table], np.ndarray],
    limit: int,
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` using ``split_by_weight``, keeping rows with the same key together."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        group_offsets = run_offsets(table[key].to_numpy())
        *complete, last = split_by_weight(
            np.add.reduceat(weight_fn(table), group_offsets[:-1]), limit
        )
        yield from (
            table[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            for chunk in complete
        )
        pending = table[group_offsets[last.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def release_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and NumPy use separate allocators, and neither can reuse memory that the other retains. Python workers are
    reused across tasks, so a worker would otherwise keep holding the sum of both allocators' peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    combined = first ^ (first >> 29)
    combined *= GOLDEN
    combined += second
    combined ^= combined >> 32
    return combined


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a different hash permutation for MinHash."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN) | 1


def eight_bytes(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a big-endian uint64, which sorts like its bytes, at each position and at ``padding`` extra positions."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    span: int = 1,
) -> np.ndarray:
    """Reduce sliding windows of ``width`` positions by doubling. Each input value covers ``span`` positions."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
