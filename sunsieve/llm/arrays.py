"""NumPy helpers for hashing and for processing runs of equal keys."""

import numpy as np
import pyarrow as pa

# The shifts and multipliers of the SplitMix64 generator, and its odd increment.
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN_GAMMA
    for shift, multiplier in _SPLITMIX_STEPS:
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, zero-padding past the end."""
    window_hashes = hashes.copy()
    for offset in range(1, window_size):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes[:-offset] += hashes[offset:]
    return mix64(window_hashes)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and every element that differs from the previous one in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def occurrence_counts(keys: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element's key."""
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(lengths, lengths)
    return counts


def unique_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects one element per distinct key."""
    order = np.argsort(keys)
    mask = np.zeros(len(keys), bool)
    mask[order[is_run_start(keys[order])]] = True
    return mask


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of integers, wrapping on overflow. Runs may be empty."""
    prefix_sums = np.concatenate(
        [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
    )
    ends = np.cumsum(lengths)
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def to_struct_list_array(
    lengths: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow array with one list of structs per consecutive run of ``fields``."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), structs
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buf, data_buf = strings.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of each consecutive run of ``values``."""
    offsets = np.append(0, np.cumsum(lengths)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
