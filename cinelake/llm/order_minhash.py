"""Document fingerprints whose likeness falls with edit distance, by Order MinHash.

A text's k-mers are numbered by occurrence, so that repeats count. Each hash
function selects the k-mers with its smallest values, puts them back into the
order in which the text has them, and hashes that tuple. Texts then agree in a
hash only if they share these k-mers and have them in the same order: moved
parts count as differences, which a plain MinHash does not see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points of a k-mer (two threes), k-mers of a tuple, and tuples of a fingerprint.
KMER, TUPLE, HASHES = 6, 2, 64
#: Hexadecimal digits that each tuple's hash takes in a fingerprint.
DIGITS = 4

#: Stands before and after every text, so that short texts have k-mers too; it is no code point.
_EDGE = np.full(KMER - 1, 0x110000, np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(11).integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
#: K-mers hashed at once, which bounds the memory for very long texts.
_SLICE = 1 << 12


def _mixed(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ values) * _MIX
    return mixed ^ (mixed >> np.uint64(31))


def kmer_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each k-mer of the text, in order."""
    points = np.concatenate([_EDGE, np.frombuffer(text.encode("utf-32-le"), np.uint32), _EDGE])
    # A code point takes 21 bits, so three of them are hashed at once.
    points = points.astype(np.uint64)
    threes = points[:-2] | points[1:-1] << np.uint64(21) | points[2:] << np.uint64(42)
    return _mixed(_mixed(np.uint64(KMER), threes[:-3]), threes[3:])


def occurrences(hashes: np.ndarray) -> np.ndarray:
    """For each k-mer, how many equal ones the text has before it."""
    bits = np.uint64(len(hashes).bit_length())
    places = np.arange(len(hashes), dtype=np.uint64)
    # Sorting the hash with the place in its low bits is faster than a stable sort by hash.
    keys = np.sort((hashes >> bits << bits) | places)
    starts = np.concatenate([[True], keys[1:] >> bits != keys[:-1] >> bits])
    numbers = np.empty(len(hashes), np.uint64)
    numbers[keys & ((np.uint64(1) << bits) - np.uint64(1))] = places - np.maximum.accumulate(np.where(starts, places, 0))
    return numbers


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The places of the ``size`` smallest values under each hash function, one row for each."""
    found, places = [], []
    for at in range(0, len(values), _SLICE):
        hashed = values[at : at + _SLICE] * _FACTORS
        for _ in range(min(size, hashed.shape[1])):
            least = hashed.argmin(axis=1)[:, None]
            found.append(np.take_along_axis(hashed, least, axis=1))
            places.append(least + at)
            np.put_along_axis(hashed, least, np.uint32((1 << 32) - 1), axis=1)
    places = np.hstack(places)
    if places.shape[1] == size:
        return places
    return np.take_along_axis(places, np.argsort(np.hstack(found), axis=1, kind="stable")[:, :size], axis=1)


def order_minhash(text: str | None) -> str:
    """The fingerprint of a text in hexadecimal; null counts as empty, which is a text like any other."""
    hashes = kmer_hashes(text or "")
    values = (_mixed(hashes, occurrences(hashes)) >> np.uint64(32)).astype(np.uint32)
    places = np.sort(_smallest(values, min(TUPLE, len(values))), axis=1)
    tuples = np.zeros(HASHES, np.uint64)
    for column in places.T:
        tuples = _mixed(tuples, hashes[column])
    return (tuples >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The Order MinHash fingerprint of a text column; equal texts have equal ones."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([order_minhash(t) for t in texts], dtype=object)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes that two fingerprints have in common, from 0 to 1."""
    places = F.sequence(F.lit(0), F.lit(HASHES - 1))
    part = lambda fingerprint, i: F.substr(fingerprint, i * DIGITS + 1, F.lit(DIGITS))
    return F.size(F.filter(places, lambda i: part(a, i) == part(b, i))) / HASHES
