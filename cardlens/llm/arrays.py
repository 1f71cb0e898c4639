"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BYTES_PER_ROW = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the 64-bit integers."""
    # The multipliers and shifts of the SplitMix64 finaliser.
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    # 2**64 divided by the golden ratio; it keeps pairs of zeros from hashing to zero.
    return mix64(
        mix64(first) + np.asarray(second).astype(np.uint64) + 0x9E3779B97F4A7C15
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first or differs from the one before it in any key."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for key in keys:
        opens[1:] |= key[1:] != key[:-1]
    return opens


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and how long it is."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` up to each length, all in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, none of them null, end to end, and each text's offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text plus one whole text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        starts, _ = runs(lengths_to_offsets(sizes)[:-1] // limit)
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts, none of them null, at ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        encoded = pieces.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def text_numbers(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
