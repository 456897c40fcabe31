"""Groups sliding byte windows by minimizer so that identical windows land in the same group.

A window's anchor (its minimizer) is its fixed-width substring with the smallest hash, so identical
windows have the same anchor. Adjacent windows usually share an anchor and form a single run.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sunsieve.llm.arrays import flatten_bytes, find_runs

# Number of windows hashed per chunk, regardless of the length of individual texts.
_CHUNK = 1 << 15
# Odd base of the polynomial hash. The low bits of each hash are replaced by the anchor's position.
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchoredRuns(NamedTuple):
    """Runs of ``count`` windows from offset ``start`` in text ``row``, with their anchor hashes."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def iter_anchored_runs(
    texts: pa.Array, length: int, width: int
) -> Iterator[AnchoredRuns]:
    """Yield runs that cover each ``length``-byte window exactly once. Texts must be non-null."""
    data, offsets = flatten_bytes(texts)
    span = _CHUNK + length - 1
    powers = _powers(_HASH_BASE, span + width + 1)
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), span)
    positions = np.arange(span, dtype=np.uint64)
    position_mask = np.uint64((1 << span.bit_length()) - 1)
    for chunk_start in range(0, len(data) - length + 1, _CHUNK):
        chunk = data[chunk_start : chunk_start + span]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * inverse_powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[width:] - prefix_sums[:-width]) * powers[
            width : len(prefix_sums)
        ]
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], length - width + 1
        )
        # Also split runs at text boundaries and where windows start to cross those boundaries.
        text_bounds = (
            offsets[slice(*np.searchsorted(offsets, [chunk_start, chunk_start + span]))]
            - chunk_start
        )
        run_bounds = np.concatenate(
            [
                find_runs(minimizers)[0],
                text_bounds,
                text_bounds - length + 1,
                [len(minimizers)],
            ]
        )
        run_bounds = np.unique(run_bounds.clip(0, len(minimizers)))
        starts = run_bounds[:-1] + chunk_start
        rows = np.searchsorted(offsets, starts, side="right") - 1
        within_text = starts + length <= offsets[rows + 1]
        anchors = hashes[minimizers[run_bounds[:-1]] & position_mask].view(np.int64)
        run_columns = rows, starts - offsets[rows], np.diff(run_bounds), anchors
        yield AnchoredRuns(*(column[within_text] for column in run_columns))
