"""Elias-Fano codes of non-decreasing integers, with select.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each.  The low
bits of every value are packed; the high parts are set bits of one bit string,
value ``i`` at position ``high + i``.  The position of every 256th set bit is
kept, so a value or a range is decoded from near its place.
"""

from __future__ import annotations

import struct

import numpy as np

_STEP = 256
_HEAD = struct.Struct("<QQBQQ")


def _pack_low(values: np.ndarray, width: int) -> bytes:
    if not width:
        return b""
    out = []
    for i in range(0, len(values), 1 << 16):  # a multiple of 8, so chunks end on whole bytes
        octets = values[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        out.append(np.packbits(np.unpackbits(octets, axis=1)[:, 64 - width :]).tobytes())
    return b"".join(out)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned integers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0, 0, 0)
    top = int(values[-1])
    width = max(0, (top // n).bit_length() - 1)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) // 8 + 1, np.uint8)
    np.bitwise_or.at(high, places >> 3, (1 << (places & 7)).astype(np.uint8))
    marks = places[::_STEP].astype("<u8").tobytes()
    low = _pack_low(values, width)
    return _HEAD.pack(n, top, width, len(low), len(high)) + low + high.tobytes() + marks


class EliasFano:
    """Random access to a code made by :func:`encode`."""

    def __init__(self, code: bytes):
        self.n, self.top, self._width, n_low, n_high = _HEAD.unpack_from(code)
        at = _HEAD.size
        self._low = np.frombuffer(code, np.uint8, n_low, at)
        self._high = np.frombuffer(code, np.uint8, n_high, at + n_low)
        self._marks = np.frombuffer(code, "<u8", -(-self.n // _STEP), at + n_low + n_high)

    def __len__(self) -> int:
        return self.n

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Values ``start`` to ``stop - 1``."""
        start, stop = max(0, start), min(stop, self.n)
        if start >= stop:
            return np.zeros(0, np.uint64)
        mark, after = start // _STEP, -(-stop // _STEP)
        first = int(self._marks[mark])
        last = int(self._marks[after]) if after < len(self._marks) else 8 * len(self._high)
        bits = np.flatnonzero(np.unpackbits(self._high[first // 8 : last // 8 + 1], bitorder="little"))
        bits = bits[first % 8 <= bits] + first // 8 * 8
        ranks = np.arange(start, stop)
        high = (bits[start - mark * _STEP :][: stop - start] - ranks).astype(np.uint64)
        if not self._width:
            return high
        w = self._width
        a = start * w
        packed = np.unpackbits(self._low[a // 8 : -(-stop * w // 8)])[a % 8 :][: (stop - start) * w].reshape(-1, w)
        low = np.zeros(stop - start, np.uint64)
        for j in range(w):
            low = (low << np.uint64(1)) | packed[:, j].astype(np.uint64)
        return (high << np.uint64(w)) | low
