"""CRC-32 of many spans of one byte array at once.

The CRC of a message is the XOR of what each byte adds, given how far it stands
from the end, and a constant for the length. So the bytes of all spans are looked
up in one table and combined with one reduction. Spans longer than the table
are cut into blocks, which are folded together in pairs.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Distances from the end that the table covers.
REACH = 64
#: Bytes that are looked up at once, so that the work stays in the processor's cache.
CHUNK = 1 << 16
CONSTANTS = np.array([zlib.crc32(bytes(size)) for size in range(1 << 10)], dtype=np.uint32)
TABLE = np.array([zlib.crc32(bytes([byte]) + bytes(behind)) for behind in range(REACH) for byte in range(256)], dtype=np.uint32)
TABLE ^= np.repeat(CONSTANTS[1 : REACH + 1], 256)
#: Tables of _shifts, made when they are needed.
SHIFTS: list[np.ndarray] = []


def _shifts(level: int) -> np.ndarray:
    """What REACH << level further bytes make of each of the four bytes of a CRC."""
    while len(SHIFTS) <= level:
        values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        if SHIFTS:
            last = len(SHIFTS) - 1
            SHIFTS.append(shifted(shifted(values, last), last))
        else:
            zeros = bytes(REACH)
            found = np.array([zlib.crc32(zeros, int(value)) for value in values.ravel()], dtype=np.uint32)
            SHIFTS.append((found ^ np.uint32(zlib.crc32(zeros))).reshape(4, 256))
    return SHIFTS[level]


def shifted(values: np.ndarray, level: int) -> np.ndarray:
    """Contributions of blocks that stand REACH << level bytes further from the end."""
    table = _shifts(level)
    return table[0][values & 255] ^ table[1][values >> 8 & 255] ^ table[2][values >> 16 & 255] ^ table[3][values >> 24]


def _contributions(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the bytes of each span, REACH at most, add to its CRC."""
    sizes = ends - starts
    after = np.cumsum(sizes)
    before, at = after - sizes, np.arange(after[-1], dtype=np.int32)
    origin = int(starts.min())  # small numbers take half the time
    behind = np.repeat((after - 1).astype(np.int32), sizes) - at
    behind <<= 8
    at += np.repeat((starts - before - origin).astype(np.int32), sizes)
    behind += data[origin:].take(at)
    return np.bitwise_xor.reduceat(TABLE.take(behind), before)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each ``data[start:end]``; no span may be empty."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    sizes = ends - starts
    blocks = -(-sizes // REACH)
    span = np.repeat(np.arange(len(starts)), blocks)
    behind = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(span))  # blocks between this one and the span's end
    last = ends[span] - behind * REACH
    first = np.maximum(last - REACH, starts[span])
    total = np.cumsum(last - first)
    cuts = [0, *np.unique(np.searchsorted(total, np.arange(CHUNK, total[-1], CHUNK))), len(span)]
    found = np.concatenate([_contributions(data, first[a:b], last[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b])
    level = 0
    while behind.any():
        odd = behind & 1 == 1
        found[odd] = shifted(found[odd], level)
        behind >>= 1
        heads = np.flatnonzero((np.diff(span, prepend=-1) != 0) | (np.diff(behind, prepend=-1) != 0))
        found, span, behind = np.bitwise_xor.reduceat(found, heads), span[heads], behind[heads]
        level += 1
    constants = CONSTANTS[np.minimum(sizes, len(CONSTANTS) - 1)]
    for size in np.unique(sizes[sizes >= len(CONSTANTS)]):
        constants[sizes == size] = zlib.crc32(bytes(int(size)))
    return found ^ constants
