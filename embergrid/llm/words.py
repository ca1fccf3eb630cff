"""Vectorized word tokenization and hashing for batches of text within a Spark task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
ROW_BYTES = 512
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_NON_SPACE_TABLE = bytes(
    byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)
)
_ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_UNICODE_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes by repeatedly combining pairs of shorter windows."""
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `n_bytes` of `text`, to bound task memory usage."""
    for batch in batches:
        yield from slice_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), n_bytes
        )
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices whose `row_sizes` sum to about `n_bytes`."""
    starts = np.unique(
        counts_to_offsets(row_sizes + ROW_BYTES)[:-1] // n_bytes, return_index=True
    )[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `texts_to_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lookup_byte_flags(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table of zeros and ones."""
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as byte spans of `data`. Text `i` has the words in `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing the text."""
        return cls._runs(texts, _NON_SPACE_TABLE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words."""
        return cls._runs(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, " "
            ),
            _ALPHANUMERIC_TABLE,
        )

    @classmethod
    def _runs(cls, texts: pa.Array, table: bytes) -> "Words":
        data, offsets = texts_to_bytes(texts)
        in_word = lookup_byte_flags(data, table)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes`. Words are read in 8-byte chunks."""
        sizes = self.ends - self.starts
        if max_bytes:
            sizes = np.minimum(sizes, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_idx = np.flatnonzero(sizes > 8)
        run_idx, chunk_idx = expand_runs((sizes[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[run_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64))
        )
        return hashes + sizes.astype(np.uint64) * GOLDEN_GAMMA
