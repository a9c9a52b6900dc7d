"""BagMinHash: signatures whose registers agree with the probability of the weighted Jaccard
similarity of two multisets.

Every shingle owns a Poisson process in the plane of time and weight. A register keeps the earliest
point that falls on it at a height within the shingle's multiplicity. Weights are discretised in
strips that double in height, so a process is only generated as high as the multiplicity needs, and
only until no register of the text can still improve.
"""

from __future__ import annotations

import numpy as np
import xxhash

REGISTERS = 256
SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread permutation of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


REMEMBERED_WORDS = 50_000


class WordHashes(dict):
    """Remembers the hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of all runs of five words, repeats included; a shorter text is one shingle.

    Words are what stands between ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), dtype=_U, count=len(words))
    if not len(h):
        return h
    size = min(SHINGLE_WORDS, len(h))
    found = np.full(len(h) - size + 1, _U(size))
    for i in range(size):
        found = mix(found * _STEP + h[i : len(h) - size + 1 + i])
    return found


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Registers of many multisets at once, given as (distinct hashes, multiplicities).

    A register holds the time of its point, which is as good as a hash: equal times mean that the
    same shingle won. Empty multisets leave their registers infinite.
    """
    registers = np.full(len(bags) * REGISTERS, np.inf)
    if not bags:
        return registers.reshape(0, REGISTERS)
    owner = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    element = np.concatenate([b[0] for b in bags])
    weight = np.concatenate([b[1] for b in bags]).astype(float)
    parts = [(owner, element, weight, np.zeros(len(owner), dtype=_U))]
    strip = 1
    while len(high := np.flatnonzero(weight > 2.0 ** (strip - 1))):
        parts.append((owner[high], element[high], weight[high], np.full(len(high), strip, dtype=_U)))
        strip += 1
    owner, element, weight, strips = (np.concatenate(x) for x in zip(*parts))
    height = np.where(strips > 0, 2.0 ** (strips.astype(float) - 1), 1.0)  # also where a strip above the first begins
    seed = mix(element ^ mix(strips + _STEP))
    time = np.zeros(len(owner))
    while len(owner):
        seed = seed + _STEP
        drawn = mix(seed)
        time = time - np.log1p((drawn >> _U(11)) * -(2.0**-53)) / height
        place = owner * REGISTERS + (drawn & _U(REGISTERS - 1)).astype(np.int64)
        inside = strips == 0
        if not inside.all():
            up = height * (1 + (mix(drawn ^ _STEP) >> _U(11)) * 2.0**-53)
            inside |= up < weight
            np.minimum.at(registers, place[inside], time[inside])
        else:
            np.minimum.at(registers, place, time)
        last = registers.reshape(-1, REGISTERS).max(axis=1)
        going = time < last[owner]
        owner, weight, strips, height, seed, time = (x[going] for x in (owner, weight, strips, height, seed, time))
    return registers.reshape(-1, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band; texts agree on a key if they agree on all its registers."""
    bits = np.ascontiguousarray(registers[:, : BANDS * ROWS]).view(_U).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(mix(np.arange(BANDS, dtype=_U) + _STEP), bits.shape[:2]).copy()
    for i in range(ROWS):
        keys = mix(keys * _STEP + bits[:, :, i])
    return keys.view(np.int64)


def sketches(registers: np.ndarray) -> np.ndarray:
    """Two bits of every register, as 4 + 4 numbers a text: enough to estimate similarities."""
    bits = mix(np.ascontiguousarray(registers).view(_U))
    planes = [np.packbits((bits >> _U(k) & _U(1)).astype(np.uint8), axis=1).view(np.int64) for k in (0, 1)]
    return np.concatenate(planes, axis=1)
