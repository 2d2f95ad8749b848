"""Vectorized tokenization of text batches into exact (unhashed) words."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsecard.llm.arrays import prefix_sums

WHITESPACE = b" \t\n\v\f\r"


class TokenizedTexts:
    """A batch of non-null texts split into words, the runs of bytes between ASCII ``separators``.

    ``separators`` must include the line feed.

    Attributes:
        content: The concatenated texts, with a line feed before and after each.
        text_starts: The start offset of each text in ``content``, followed by an end sentinel.
        starts, ends: The start and end offsets of each word in ``content``.
        first_words: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, separators: bytes) -> None:
        self._separators = separators
        self.content = b"\n".join([b"", *as_bytes(texts), b""])
        self.text_starts = prefix_sums(pc.binary_length(texts).to_numpy() + 1) + 1
        is_separator = self._marks(separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_words = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def spellings(self) -> pa.StringArray:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's dictionary index into :attr:`spellings`."""
        return self._encoded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.first_words) - 1), np.diff(self.first_words)
        )

    def pieces(self, delimiters: bytes) -> np.ndarray:
        """Return each word's segment id, which increases at text boundaries and ``delimiters``."""
        is_segment_start = np.zeros(len(self) + 1, bool)
        is_segment_start[self.first_words] = True
        is_segment_start[
            np.searchsorted(self.starts, np.flatnonzero(self._marks(delimiters)))
        ] = True
        return np.cumsum(is_segment_start[:-1], dtype=np.int32)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = pa.py_buffer(prefix_sums(self.ends - self.starts, np.int32))
        data = pa.py_buffer(self.content.translate(None, self._separators))
        return pa.StringArray.from_buffers(len(self), offsets, data).dictionary_encode()

    def _marks(self, target_bytes: bytes) -> np.ndarray:
        table = bytes(byte in target_bytes for byte in range(256))
        return np.frombuffer(self.content.translate(table), bool)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert each text to a Python ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def iter_equal_runs(values: pa.Array) -> Iterator[tuple[object, slice]]:
    """Iterate over runs of consecutive equal values as (value, slice) pairs."""
    runs = pc.run_end_encode(values)
    ends = runs.run_ends.to_pylist()
    return zip(runs.values.to_pylist(), map(slice, [0, *ends], ends), strict=True)


def tokenize_by_language(
    batches: Iterator[pa.RecordBatch], separators: bytes, *secondary_sort_keys: str
) -> Iterator[tuple[str, pa.RecordBatch, TokenizedTexts]]:
    """Group each batch by ``lang`` and yield the language, its rows and their tokenized ``text``.

    ASCII letters are lowercased before tokenizing.
    """
    for batch in batches:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("lang", *secondary_sort_keys)]
        )
        for lang, row_slice in iter_equal_runs(batch["lang"]):
            yield lang, batch[row_slice], TokenizedTexts(
                pc.ascii_lower(batch["text"][row_slice]), separators
            )


def batch_with_constants(
    labels: dict[str, object], **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Build a record batch with one constant column per entry in ``labels``, then ``columns``."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {name: pa.repeat(value, n_rows) for name, value in labels.items()} | columns
    )
