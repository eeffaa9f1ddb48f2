"""Vectorized word splitting and hashing on the UTF-8 bytes of a text batch, without a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendscore.llm.ragged import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    utf8_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words:
    """A batch of texts split into words on ``separators``, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        lower_ascii: bool = False,
    ):
        self.data, self.text_offsets = utf8_bytes(
            pc.ascii_lower(texts) if lower_ascii else texts
        )
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(is_word_byte) + b"\0", bool
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_indices - self.offsets[self.text_of[word_indices]]

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every run (n-gram) of ``length`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def run_hashes(self, starts: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit multilinear hash of the run of ``length`` words at each start index."""
        coefficients = _splitmix64_finalize(
            np.arange(1, length + 1, dtype=np.uint64) + np.uint64(seed << 32)
        ) | np.uint64(1)
        hashes = np.zeros(len(starts), np.uint64)
        for offset, coefficient in enumerate(coefficients):
            hashes += self._hashes[offset:].take(starts) * coefficient
        return hashes.view(np.int64)

    def take(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return as_binary(self.data, boundaries, pa.string()).take(2 * word_indices)

    def joined(self, word_indices: np.ndarray) -> pa.Array:
        """Join each text's selected words with single spaces. ``word_indices`` must be in ascending order."""
        return pc.binary_join(
            as_lists(
                self.take(word_indices), np.searchsorted(word_indices, self.offsets)
            ),
            " ",
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        """Per-word hashes, computed by hashing each eight-byte chunk together with its end offset in the word."""
        word_lengths = self.ends - self.starts
        chunk_counts = (word_lengths + 7) >> 3
        chunk_starts = concat_ranges(0, chunk_counts) << 3
        chunk_ends = np.minimum(chunk_starts + 8, np.repeat(word_lengths, chunk_counts))
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        chunks = uint64_view[np.repeat(self.starts, chunk_counts) + chunk_starts] << (
            (chunk_starts + 8 - chunk_ends) << 3
        ).view(np.uint64)
        return np.add.reduceat(
            _splitmix64_finalize(
                _splitmix64_finalize(chunks) + chunk_ends.view(np.uint64)
            ),
            lengths_to_offsets(chunk_counts)[:-1],
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
