"""Fingerprints of stretches of text, computed for whole arrays of bytes at once."""

from __future__ import annotations

import functools

import numpy as np

#: Bytes handled at once; longer texts are cut into overlapping pieces.
PIECE = 1 << 21


class Fingerprint:
    """Polynomial fingerprints modulo 2**64 of any stretch of a text."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        base = int(rng.integers(1 << 60, 1 << 61)) * 8 + 5
        self.powers, self.inverse = self.series(base), self.series(pow(base, -1, 1 << 64))

    @staticmethod
    def series(base: int) -> np.ndarray:
        out = np.full(PIECE + 1024, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def sums(self, text: np.ndarray) -> np.ndarray:
        out = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[text] * self.powers[:len(text)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        found = (sums[stop] - sums[start]) * self.inverse[start]
        return found ^ (found >> np.uint64(29))


@functools.cache
def fingerprints() -> tuple[Fingerprint, Fingerprint]:
    return Fingerprint(1), Fingerprint(2)


def changes(found: np.ndarray, *keys: str) -> np.ndarray:
    """Where, in a sorted array, a row differs from the one before in any of the fields."""
    new = np.ones(len(found), bool)
    new[1:] = np.any([found[k][1:] != found[k][:-1] for k in keys], axis=0)
    return new
