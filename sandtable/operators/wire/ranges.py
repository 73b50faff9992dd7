"""Scan a byte range for frames without knowing the offset at which the scan enters it.

A frame's start offset depends on all preceding frames, but whether a frame *could* start at an
offset depends only on the bytes there. A range can therefore be scanned from all candidate entry
offsets at once. Chaining each range's exit offset to the next range's entry offset then
reproduces the sequential scan.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Sentinel exit offset for a scan that hits bytes which stop parsing of the file.
STOPPED = -1
# DIS frames are shorter than this, so a scan never enters a range at a larger offset.
MAX_ENTRY_OFFSETS = 1 << 16
# Number of bytes that a header at the end of a range may extend past it.
LOOKAHEAD_BYTES = 12


class Framing(NamedTuple):
    """Rules for locating frame boundaries in a wire format.

    ``possible_frames(data, size, remaining)`` returns the start and end offsets of each candidate
    frame that begins in the first ``size`` bytes, given ``remaining`` bytes left in the file.
    Where no frame begins, the scan advances by ``skip`` bytes, or stops if ``skip`` is None.
    """

    possible_frames: Callable[[np.ndarray, int, int], tuple[np.ndarray, np.ndarray]]
    skip: int | None


def compute_range_transitions(
    framing: Framing,
    data: bytes,
    size: int,
    remaining: int,
    entry_offset: int | None = None,
) -> np.ndarray:
    """Return a three-row transition table: ascending entry offsets, exit offsets and frame counts.

    All offsets are relative to the start of the range. Without an ``entry_offset``, the table holds
    the first ``MAX_ENTRY_OFFSETS`` entry offsets from which the scan reaches the end of the range.
    """
    padded = np.frombuffer(data.ljust(size + LOOKAHEAD_BYTES, b"\0"), np.uint8)
    starts, ends = framing.possible_frames(padded, size, remaining)
    if entry_offset is not None:
        entry_offsets = np.array([entry_offset])
    else:
        entry_offsets = (
            np.arange(min(size, MAX_ENTRY_OFFSETS)) if framing.skip else starts
        )

    # Skipping preserves the offset modulo the skip size, so search for the next frame only among
    # offsets with the same remainder.
    stride = framing.skip or size + 1
    order = np.argsort(
        (starts % stride).astype(np.min_scalar_type(stride)), kind="stable"
    )
    sorted_keys = np.append(
        (starts % stride << 32 | starts)[order], np.iinfo(np.int64).max
    )
    node_offsets = np.append(ends[order], entry_offsets)
    clamped_offsets = np.minimum(node_offsets, size)
    next_idx = np.searchsorted(
        sorted_keys, clamped_offsets % stride << 32 | clamped_offsets
    )
    has_next = sorted_keys[next_idx] >> 32 == clamped_offsets % stride
    path_ends, frame_counts = _resolve_path_ends(
        np.where(has_next, next_idx, np.arange(len(next_idx))), has_next
    )

    exit_offsets = node_offsets[path_ends[len(ends) :]]
    fallback_exits = size + (exit_offsets - size) % stride if framing.skip else STOPPED
    table = np.stack(
        [
            entry_offsets,
            np.where(exit_offsets >= size, exit_offsets, fallback_exits),
            frame_counts[len(ends) :],
        ]
    )
    return (
        table
        if entry_offset is not None
        else table[:, table[1] != STOPPED][:, :MAX_ENTRY_OFFSETS]
    )


def _resolve_path_ends(
    successor: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terminal node and step count of each node's path, using pointer doubling."""
    successor = successor.astype(np.int32)
    steps = steps.astype(np.int32)
    while (successor_steps := steps.take(successor)).any():
        steps += successor_steps
        successor = successor.take(successor)
    return successor, steps
