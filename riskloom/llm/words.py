"""Vectorized splitting and hashing of the texts that a task holds."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# What stands among word hashes for the marks at either end of a text.
BEGIN_MARK, END_MARK = np.array([_FIRST_MULTIPLIER, _SECOND_MULTIPLIER], np.uint64)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about `size` bytes in `column`, which bounds the arrays derived from them."""
    for batch in batches:
        block_of_row = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        bounds = run_bounds(block_of_row)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    opens = np.ones(len(values) + 1, bool)
    opens[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range `start, start + length`, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The integer sums of `values[bounds[i]:bounds[i + 1]]`."""
    return np.diff(lengths_to_bounds(values)[bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """The hashes of short sequences, given the hashes of their first, second and further parts."""
    total = parts[0]
    for part in parts[1:]:
        total = total * _GOLDEN + part
    return mix64(total)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lower-cased UTF-8 texts with spaces in place of all but letters, digits and combining marks."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return [text.translate(_ASCII_NON_ALNUM_TO_SPACE) for text in encode_utf8(lowered)]


class TokenizedTexts:
    """The words of many texts, split at ASCII white space and numbered through.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        inside = (codes != 32) & (codes - 9 > 4)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.text_starts = (
            lengths_to_bounds(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, over all its bytes."""
        lanes = self._lanes()
        lengths = self.ends - self.starts
        total = mix64(
            lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        rest = (
            lanes[self.starts[word] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
        )
        total[long] += np.add.reduceat(
            combine_hashes(offset.view(np.uint64), rest),
            lengths_to_bounds(further)[:-1],
        )
        return mix64(total)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of more than `size` bytes, at most 8, and a hash of those first bytes."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        return longer, mix64(self._lanes()[self.starts[longer]] & _LOW_BYTE_MASKS[size])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The number of windows of `width` consecutive words in each text, and a rolling hash of each window."""
        hashes = self.hashes()
        counts = np.maximum(self.counts - width + 1, 0)
        powers = np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64))
        inverses = np.cumprod(
            np.full(len(hashes), pow(_GOLDEN, -1, 1 << 64), np.uint64)
        )
        prefixes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
        firsts = concat_ranges(self.bounds[:-1], counts)
        return counts, mix64(
            (prefixes[firsts + width] - prefixes[firsts]) * inverses[firsts]
        )

    def _lanes(self) -> np.ndarray:
        """The eight bytes from each position on, as one number."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
