"""Hashes of words and of runs of words, computed on a text's UTF-8 bytes with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_WORDS = 1 << 16
_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWERED = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_IN_WORD = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | (_BYTES >= 128)
_POWERS = np.cumprod(np.full(1024, _ODD, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, first byte and end byte.

    A word is a run of ASCII letters, digits and non-ASCII characters; ASCII case is
    ignored. Temporary memory is bounded by a block of words, whatever the text's length.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _BLOCK_WORDS):
        first, lengths = starts[at:at + _BLOCK_WORDS], (ends - starts)[at:at + _BLOCK_WORDS]
        begins = np.cumsum(lengths) - lengths
        inside = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        letters = _LOWERED[data[np.repeat(first, lengths) + inside]]
        hashes[at:at + _BLOCK_WORDS] = np.add.reduceat(letters * _POWERS[inside & 1023], begins)
    return mix(hashes), starts, ends


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for every run of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * _ODD + words[k:len(words) - size + 1 + k]
    return mix(runs)


def label_occurrences(values: np.ndarray) -> np.ndarray:
    """Makes repeated values distinct by the number of earlier equal ones."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    place = np.arange(len(values))
    begins = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(values)]
    if begins.all():
        return values
    earlier = (place - np.maximum.accumulate(np.where(begins, place, 0))).astype(np.uint64)
    labelled = np.empty_like(values)
    labelled[order] = np.where(earlier == 0, ordered, mix(ordered + earlier * _ODD))
    return labelled


def as_long(values: np.ndarray) -> np.ndarray:
    """The same bits as signed numbers, as Spark stores them."""
    return values.view(np.int64)
