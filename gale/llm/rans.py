"""Interleaved range asymmetric numeral system coding of token ids in numpy.

A static table gives every token a frequency out of 2^20.  A block's ids are
dealt in turn to many lanes, each with a state of its own, so that one numpy
operation codes one id of every lane.  Checkpoints hold the lanes' states at
regular steps: decoding can start at any of them, and a checksum covers the ids
from one to the next.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LANES, IDS_PER_LANE = 1024, 128
STEPS_BETWEEN = 128


class FrequencyTable:
    """Frequencies of token ids that sum to 2^20; every id with a count gets one at least."""

    def __init__(self, counts: np.ndarray):
        total, size = counts.sum(), 1 << SCALE_BITS
        shares = np.where(counts > 0, np.maximum(1, counts * (size / max(total, 1)) // 1), 0).astype(np.int64)
        excess = int(shares.sum()) - size
        # The largest shares take up what rounding left over, in proportion.
        for i in np.argsort(-shares, kind="stable"):
            if excess == 0 or total == 0:
                break
            change = min(excess, int(shares[i]) - int(shares[i]) // 2 - 1) if excess > 0 else excess
            shares[i] -= change
            excess -= change
        self.frequency = shares.astype(np.uint64)
        self.start = (np.cumsum(shares) - shares).astype(np.uint64)
        self.token = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)


@dataclass
class Checkpoint:
    """Where decoding can start: the first id, the first word, the lanes' states, and the ids' checksum up to the next."""
    first_id: int
    first_word: int
    states: bytes
    checksum: int


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[Checkpoint]]:
    """Coded words of a block and its checkpoints; the first checkpoint starts the block."""
    if len(ids) == 0:
        return b"", []
    lanes = int(np.clip(len(ids) // IDS_PER_LANE, 1, LANES))
    steps = -(-len(ids) // lanes)
    padded = np.full(steps * lanes, ids[0], np.int64)
    padded[:len(ids)] = ids
    frequency, start = (x[padded].reshape(steps, lanes) for x in (table.frequency, table.start))
    states = np.full(lanes, LOWEST, np.uint64)
    words, written, marks = [], 0, []
    for step in range(steps - 1, -1, -1):
        f = frequency[step]
        full = states >= f << np.uint64(63 - SCALE_BITS)
        words.append(states[full].astype("<u4"))
        written += len(words[-1])
        states = np.where(full, states >> WORD_BITS, states)
        whole = states // f
        states = (whole << np.uint64(SCALE_BITS)) + (states - whole * f) + start[step]
        if step % STEPS_BETWEEN == 0:
            marks.append((step, written, states.astype("<u8").tobytes()))
    sections = [ids[s * lanes:(s + STEPS_BETWEEN) * lanes] for s, _, _ in marks]
    checkpoints = [Checkpoint(step * lanes, written - after, held, crc32(np.ascontiguousarray(part, "<u4")))
                   for (step, after, held), part in zip(marks, sections, strict=True)]
    return np.concatenate(words[::-1]).tobytes(), checkpoints[::-1]


def decode(words: bytes, checkpoints: list[Checkpoint], count: int, table: FrequencyTable,
           first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of a block of ``count`` ids, from checkpoint ``first`` up to ``last``; raises ValueError if a checksum differs."""
    stream, parts = np.frombuffer(words, "<u4").astype(np.uint64), []
    for i, point in enumerate(checkpoints[first:last], first):
        end = checkpoints[i + 1].first_id if i + 1 < len(checkpoints) else count
        states = np.frombuffer(point.states, "<u8").astype(np.uint64)
        steps, at = -(-(end - point.first_id) // len(states)), point.first_word
        ids = np.empty((steps, len(states)), np.uint32)
        for step in range(steps):
            slots = states & np.uint64((1 << SCALE_BITS) - 1)
            ids[step] = found = table.token[slots]
            states = table.frequency[found] * (states >> np.uint64(SCALE_BITS)) + slots - table.start[found]
            low = np.flatnonzero(states < LOWEST)
            states[low] = states[low] << WORD_BITS | stream[at:at + len(low)]
            at += len(low)
        parts.append(ids.ravel()[:end - point.first_id])
        if crc32(parts[-1].astype("<u4")) != point.checksum:
            raise ValueError(f"checksum differs in the ids from {point.first_id} to {end}")
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
