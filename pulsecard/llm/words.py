"""Vectorized tokenization of a batch of texts into word hashes, with no per-word Python loop.

Words are compared by 64-bit hashes. Words of up to eight bytes never collide, and two longer
words collide with probability 2**-64.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsecard.llm.arrays import enumerate_runs, splitmix64, prefix_sums, to_list_array

# A word is a run of bytes of the same class. Class 0 is a delimiter; non-ASCII bytes are letters.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
ALPHANUMERIC_BYTE_CLASSES = bytes(byte in _WORD_BYTES for byte in range(256))
PUNCTUATION_BYTE_CLASSES = bytes(
    0 if byte <= 32 else 1 if byte in _WORD_BYTES else 2 for byte in range(256)
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII whitespace and symbols with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )


@dataclass(frozen=True)
class Tokens:
    """The flattened token hashes of a batch of texts, with the token count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every n-gram that lies within a single text."""
        num_windows = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:num_windows]
        for offset in range(1, n):
            hashes = splitmix64(
                hashes * _HASH_MULTIPLIER + self.hashes[offset : offset + num_windows]
            )
        text_indices = self.owners()
        valid_starts = np.flatnonzero(
            text_indices[:num_windows] == text_indices[n - 1 :]
        )
        return hashes[valid_starts], valid_starts

    def shingles(self, n: int) -> "Tokens":
        """Return the shingles of ``n`` consecutive tokens as a new ``Tokens``."""
        return Tokens(self.runs(n)[0], np.maximum(self.counts - n + 1, 0))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list of signed hashes per text."""
        return to_list_array(self.hashes.view(np.int64), self.counts)


class WordOffsets:
    """The byte offsets and lengths of the words in a batch of non-null texts."""

    def __init__(
        self, texts: pa.Array, byte_classes: bytes = ALPHANUMERIC_BYTE_CLASSES
    ) -> None:
        # Space padding delimits each text and keeps an eight-byte read from any word in bounds.
        self._bytes = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        )
        class_ids = np.frombuffer(self._bytes.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        word_runs = np.flatnonzero(class_ids[boundaries] != 0)
        self._starts = boundaries[word_runs]
        self.lengths = boundaries[word_runs + 1] - self._starts
        text_starts = prefix_sums(pc.binary_length(texts).to_numpy() + 1)
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))

    def tokens(self, max_bytes: int | None = None) -> Tokens:
        """Hash each word, truncating it to ``max_bytes`` if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = splitmix64(self._eight_bytes(self._starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = enumerate_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offset = 8 * (chunk_idx + 1)
        tail_chunks = self._eight_bytes(
            self._starts[word_idx] + offset, lengths[word_idx] - offset
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64(tail_chunks + offset.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return Tokens(hashes, self.counts)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
