"""Split and hash the words of many texts at once, for the operators that run NumPy in their tasks."""

import hashlib
import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working on this much text at a time bounds a task's memory and keeps its arrays in the processor's cache.
SLICE_BYTES = 1 << 19

_CONTROL_SPACE = b"\t\n\v\f\r"
_PUNCTUATION = _CONTROL_SPACE + string.punctuation.encode()
VERBATIM = bytes.maketrans(_CONTROL_SPACE, b" " * len(_CONTROL_SPACE))
ASCII_LOWER = VERBATIM.lower()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """The words of several texts, back to back. Text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``.

    A word is ``data[starts[j]:ends[j]]``, and a text begins at ``data[origins[i]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    def rows(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def run_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text begin."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of more than ``n_bytes`` bytes, and for each a hash of that many that no word has."""
        longer = np.flatnonzero(self.ends - self.starts > n_bytes)
        return longer, mix64(
            _hash_words(self.data, self.starts[longer], self.starts[longer] + n_bytes)
        )


def split_words(texts: pa.Array, spelling: bytes = VERBATIM) -> TokenizedTexts:
    """Split at white space, after mapping the bytes through ``spelling``. A null text has no words."""
    pieces = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *pieces, b" " * 8])
    spelled = data.translate(spelling)
    in_word = np.frombuffer(spelled, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    origins = np.cumsum([1, *(len(piece) + 1 for piece in pieces)])
    return TokenizedTexts(
        _hash_words(spelled, starts, ends),
        np.searchsorted(starts, origins),
        data,
        starts,
        ends,
        origins,
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Words without regard to case, split at white space, punctuation and symbols."""
    folded = pa.array(
        [text.casefold() for text in texts.fill_null("").to_pylist()], pa.large_string()
    )
    return split_words(
        pc.replace_substring_regex(folded, r"[^\x00-\x7F\pL\pM\pN]", " "),
        _PUNCTUATION_TO_SPACE,
    )


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = hashes[:count].copy()
    for step in range(1, width):
        grams *= _HASH_BASE
        grams += hashes[step : step + count]
    return grams


def mix64(values: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64, which lets every bit of a value affect every bit of the result."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, back to back."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def to_struct_array(**fields: object) -> pa.StructArray:
    """Arrays of one length as an array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """One list per row, of the values that the ascending ``rows`` assign to it."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array between its texts, into parts of at most ``limit`` bytes plus one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    return (slice(*part) for part in pairwise([0, *cuts.tolist(), len(texts)]))


def text_udf(
    function: Callable[..., pa.Array], returns: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF whose first argument is a text. ``function`` gets the arguments in ``slices``."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = slice_by_bytes(columns[0], limit)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    return F.arrow_udf(in_slices, returns)


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all words eight bytes at a time, and the few very long ones singly."""
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    hashes = mix64(lengths.astype(np.uint64))
    longer = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        piece = eight_bytes_at[starts[longer] + offset] & _BYTE_MASKS.take(
            lengths[longer] - offset, mode="clip"
        )
        hashes[longer] = mix64(hashes[longer] + piece)
        longer = np.flatnonzero(lengths > offset + 8)
    for word in longer:
        hashes[word] = int.from_bytes(
            hashlib.blake2b(data[starts[word] : ends[word]], digest_size=8).digest()
        )
    return hashes
