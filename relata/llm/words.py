"""Words and word windows of many texts at once, as 64-bit numbers.

Texts are cut with Arrow kernels, each distinct word is hashed once per batch, and windows
of consecutive words are combined with NumPy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes) -> bytes:
    """Maps A-Z to a-z and every byte of ``separators`` to a space."""
    table = bytearray(range(256))
    for upper in range(0x41, 0x5B):
        table[upper] = upper + 32
    for b in separators:
        table[b] = 0x20
    return bytes(table)


#: Words are whatever stands between ASCII white space.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, ASCII digits and characters beyond ASCII.
LETTERS_AND_DIGITS = byte_table(bytes(b for b in range(0x80) if not chr(b).isalnum()))


def pieces(texts: pa.Array, size: int = 3_000_000) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about ``size`` bytes, with the place of each run; a longer text is a run by itself."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


class Words:
    """The words of a batch: ``hashes`` of all words in a row; text i has those from starts[i] to starts[i + 1].

    A null text has no words.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        plain = data[offsets[0]:offsets[-1]].to_pybytes().translate(table) if offsets[-1] > offsets[0] else b""
        texts = pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain)])
        split = pc.ascii_split_whitespace(texts)
        bounds = split.offsets.to_numpy()
        found = split.values.slice(bounds[0], bounds[-1] - bounds[0])
        real = pc.greater(pc.binary_length(found), 0)
        kept = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
        self.starts = kept[bounds - bounds[0]].astype(np.int64)
        coded = found.filter(real).dictionary_encode()
        self._codes, self._distinct = coded.indices.to_numpy(), coded.dictionary
        distinct = self._distinct.to_numpy(zero_copy_only=False).astype(object)
        self._hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
        self.hashes = self._hashes[self._codes]

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each distinct word, and how often it stands here."""
        return self._hashes, np.bincount(self._codes, minlength=len(self._hashes))

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every different word of each text: the text, the word's place in ``spellings`` and how often it stands there."""
        size = max(len(self._distinct), 1)
        found, times = np.unique(np.repeat(np.arange(len(self)), np.diff(self.starts)) * size + self._codes, return_counts=True)
        return found // size, found % size, times

    @property
    def spellings(self) -> pa.Array:
        """The different words of the batch."""
        return self._distinct

    def look_up(self, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For every word, the value of its hash among the ordered ``keys``; 0 where it isn't there."""
        if not len(keys):
            return np.zeros(len(self.hashes), values.dtype)
        at = np.minimum(np.searchsorted(keys, self._hashes), len(keys) - 1)
        return np.where(keys[at] == self._hashes, values[at], 0)[self._codes]

    def spelled(self, first: int, last: int) -> str:
        """The words from ``first`` up to ``last``, separated by spaces."""
        return " ".join(self._distinct.take(pa.array(self._codes[first:last])).to_pylist())

    def windows(self, length: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first word, and hash, of every window of ``length`` words within one text.

        With ``whole_if_shorter``, a text with fewer words, but not none, is one window.
        """
        counts = np.diff(self.starts)
        end = np.repeat(self.starts[1:], counts)
        place = np.arange(len(end))
        full = place + length <= end
        if whole_if_shorter:
            full[self.starts[:-1][(counts > 0) & (counts < length)]] = True
        place, end = place[full], end[full]
        padded = np.concatenate((self.hashes, np.zeros(length, np.uint64)))
        value = np.zeros(len(place), np.uint64)
        for k in range(length):
            value = value * _MIX + np.where(place + k < end, padded[place + k], np.uint64(k + 1))
            if k % 4 == 3 or k == length - 1:
                value ^= value >> np.uint64(32)
        return place, value
