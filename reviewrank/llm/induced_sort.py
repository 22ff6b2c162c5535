"""Suffix sorting by induction, with queues that move to disk when they grow.

Only suffixes at the start of a rising stretch are sorted by comparison. All others follow
from them: a suffix stands in the order of the one after it, below its own first byte. The
work goes through one queue per byte value, in which tuples arrive in sorted order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

#: Positions that a queue holds in memory.
HELD = 4_000_000

#: The depth to which the order holds.
DEPTH = 64


class Queue:
    """Positions, first in first out. A full queue is moved to a temporary file."""

    def __init__(self) -> None:
        self._parts: list[np.ndarray] = []
        self._held, self._stored, self._file = 0, 0, None

    def put(self, positions: np.ndarray) -> None:
        self._parts.append(positions)
        self._held += len(positions)
        if self._held > HELD:
            self._file = self._file or tempfile.TemporaryFile()
            self._file.seek(0, 2)
            np.concatenate(self._parts).tofile(self._file)
            self._stored += self._held
            self._parts, self._held = [], 0

    def __len__(self) -> int:
        return self._held + self._stored

    def parts(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """The positions in order in a few long arrays, or from the last to the first."""
        if backwards and self._held:
            yield np.concatenate(self._parts)[::-1]
        blocks = range(0, self._stored, HELD)
        for start in reversed(blocks) if backwards else blocks:
            self._file.seek(8 * start)
            block = np.fromfile(self._file, np.int64, min(HELD, self._stored - start))
            yield block[::-1] if backwards else block
        if not backwards and self._held:
            yield np.concatenate(self._parts)


def _deal(queues: list[Queue], letters: np.ndarray, positions: np.ndarray) -> None:
    """Put positions into the queues of their letters, keeping their order."""
    order = np.argsort(letters, kind="stable")
    letters, positions = letters[order], positions[order]
    starts = np.flatnonzero(np.append(True, letters[1:] != letters[:-1])) if len(letters) else []
    for a, b in zip(starts, [*starts[1:], len(letters)]):
        queues[letters[a]].put(positions[a:b])


def _by_bytes(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sort ``seeds`` by ``DEPTH`` bytes, eight at a time and only where the bytes so far tie."""
    tied, group = np.arange(len(seeds)), np.zeros(len(seeds), np.int64)
    for k in range(0, DEPTH, 8):
        key = words[seeds[tied] + k].astype(np.uint64)
        order = np.lexsort((key, group)) if k else np.argsort(key)
        seeds[tied], key = seeds[tied][order], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))[: len(key)]
        alone = new & np.append(new[1:], True)[: len(key)]
        tied, group = tied[~alone], np.cumsum(new)[~alone]
        if not len(tied):
            break
    return seeds


def sorted_suffixes(text: np.ndarray) -> Iterator[np.ndarray]:
    """All positions of ``text`` (bytes) in the order of their suffixes' first ``DEPTH`` bytes."""
    n = len(text)
    if not n:
        return
    # A suffix falls if it is larger than the next one; equal letters take the type of what follows.
    step = np.append(text[:-1] != text[1:], True)
    following = np.minimum.accumulate(np.where(step, np.arange(n), n)[::-1])[::-1]
    falls = np.append(text[:-1] > text[1:], True)[following]
    seeds = 1 + np.flatnonzero(falls[:-1] & ~falls[1:])
    padded = np.concatenate([text, np.zeros(DEPTH, np.uint8)])
    seeds = _by_bytes(seeds, np.ndarray((n + DEPTH - 7,), ">u8", padded, strides=(1,)))
    bounds = np.searchsorted(text[seeds], np.arange(257))

    falling, rising = [Queue() for _ in range(256)], [Queue() for _ in range(256)]

    def induce(wave: np.ndarray, queues: list[Queue], letter: int, falling_ones: bool) -> np.ndarray:
        """Queue the suffixes before those of ``wave`` and return the ones of the same letter."""
        before = wave[wave > 0] - 1
        before = before[falls[before] == falling_ones]
        letters = text[before]
        same = letters == letter
        _deal(queues, letters[~same], before[~same])
        return before[same]

    def scan(queue: Queue, queues: list[Queue], letter: int, falling_ones: bool) -> None:
        """Work through a queue, which also gets what it induces itself."""
        wave = Queue()
        for part in queue.parts():
            wave.put(part)
        while wave:
            induced = Queue()
            for part in wave.parts():
                induced.put(induce(part, queues, letter, falling_ones))
            for part in induced.parts():
                queue.put(part)
            wave = induced

    falling[text[-1]].put(np.array([n - 1]))
    for letter in range(256):
        scan(falling[letter], falling, letter, True)
        induce(seeds[bounds[letter] : bounds[letter + 1]], falling, letter, True)
    for letter in range(255, -1, -1):
        scan(rising[letter], rising, letter, False)
        for wave in falling[letter].parts(backwards=True):
            induce(wave, rising, letter, False)
    for letter in range(256):
        yield from falling[letter].parts()
        yield from rising[letter].parts(backwards=True)
