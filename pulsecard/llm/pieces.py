"""SentencePiece BPE encoding and decoding with deterministic merge dropout.

The encoder keeps a priority queue of candidate merges between adjacent symbols and applies them in
rank order, breaking ties leftmost first. With dropout (Provilkov et al., "BPE-Dropout", 2020), a
merge is skipped if a hash of the seed, row key, position and merged piece falls below the dropout
rate. No random state is involved, so a retried task produces the same ids.

Pieces never span words, so each word has its own queue, and thousands of queues are processed
together as the columns of one array. Words too long for the vectorized path fall back to a heap.
"""

import heapq
import os
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from pulsecard.llm.arrays import enumerate_runs, splitmix64, prefix_sums, to_list_array
from pulsecard.llm.batches import limit_arrow_batch_size, map_texts
from pulsecard.llm.rows import text_of

DEFAULT_MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "round_trip": pa.bool_()})

_SPACE_MARKER = "▁"
_WORD_WIDTHS = (1, 3, 5, 7, 9, 12, 16, 32, 64)
_WORD_BATCH_SIZE = 4096

# A queue entry is a bit-packed integer. From high to low: merge rank, cell index, merged piece id.
_FIELD_BITS = 21
_FIELD_MASK = 2**_FIELD_BITS - 1
_NO_ENTRY = 2**63 - 1
_TOMBSTONE = -1


class _PairTable:
    """A perfect hash table that maps a symbol pair to its merge queue entry in a single probe.

    Each left symbol has its own segment of the table, sized so that its right symbols are all
    distinct modulo the segment length.
    """

    def __init__(self, pairs: np.ndarray, entries: np.ndarray, n_symbols: int) -> None:
        left_ids = pairs >> _FIELD_BITS
        right_ids = pairs & _FIELD_MASK
        self._lengths = np.maximum(
            np.bincount(left_ids, minlength=n_symbols), 1
        ).astype(np.int32)
        while True:
            self._starts = prefix_sums(self._lengths, np.int32)
            slots = self._slots(left_ids, right_ids)
            colliding = np.unique(left_ids[np.bincount(slots)[slots] > 1])
            if not len(colliding):
                break
            self._lengths[colliding] += 1 + self._lengths[colliding] // 16
        self._rights = np.full(self._starts[-1], -1, np.int32)
        self._entries = np.full(self._starts[-1], _NO_ENTRY)
        self._rights[slots], self._entries[slots] = right_ids, entries

    def entries(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        slots = self._slots(left_ids, right_ids)
        return np.where(
            self._rights.take(slots) == right_ids, self._entries.take(slots), _NO_ENTRY
        )

    def _slots(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._starts.take(left_ids) + right_ids % self._lengths.take(left_ids)


class Vocabulary:
    """The pieces and merge rules of a BPE model with byte fallback and no text normalization."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.size = model.get_piece_size()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_pieces = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece).replace(_SPACE_MARKER, " "): piece
            for piece in normal_pieces
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model.unk_id() in self._byte_ids or any(
            " " in text.lstrip(" ") for text in ids
        ):
            raise ValueError(
                "the model must fall back to bytes and have no pieces across words"
            )

        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes.update(
            {piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())}
        )
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size + 1)]
        )

        # The id ``size`` is the sentinel for out-of-vocabulary characters.
        char_ids = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self._letter_ids = np.full(max(char_ids) + 2, self.size, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())

        scores = np.array([model.get_score(piece) for piece in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        merges = {
            ids[text[:split]] << _FIELD_BITS | ids[text[split:]]: piece
            for text, piece in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        merged_ids = np.array(list(merges.values()))
        self._pairs = np.array(list(merges))
        self._entries = ranks[merged_ids] << 2 * _FIELD_BITS | merged_ids
        self._table = _PairTable(self._pairs, self._entries, self.size + 1)
        self._piece_keys = splitmix64(
            np.arange(self.size, dtype=np.uint64)
        ) | np.uint64(1)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        vocabulary = cls(model)
        probe = " Unchanged ﬁne  Text,\twith 12 oddities \n"
        if vocabulary.encode(pa.array([probe]), pa.array([0]))[
            0
        ].as_py() != model.encode(probe):
            raise ValueError(
                f"{path} is not a BPE model that leaves its input as it is"
            )
        return vocabulary

    def encode(
        self, texts: pa.Array, keys: pa.Array, dropout: float = 0.0
    ) -> pa.ListArray:
        """Encode a batch of non-null texts as token ids, using each text's key to seed dropout."""
        prefixed = [text and f" {text}" for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, prefixed), np.int64, len(prefixed))
        codepoints = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        symbols = self._letter_ids.take(codepoints, mode="clip")
        text_index, position = enumerate_runs(lengths)
        hashes = splitmix64(
            splitmix64(keys.to_numpy().view(np.uint64))[text_index]
            + position.view(np.uint64)
        )
        drop_threshold = round(dropout * 2**64)

        is_space = codepoints == ord(" ")
        starts = np.flatnonzero(
            (position == 0) | is_space & ~np.roll(is_space, 1) | (symbols == self.size)
        )
        sizes = np.diff(starts, append=len(codepoints))
        for prev_width, width in pairwise(_WORD_WIDTHS):
            words = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            for offset in range(0, len(words), _WORD_BATCH_SIZE):
                batch = words[offset : offset + _WORD_BATCH_SIZE]
                self._merge_together(
                    symbols, hashes, drop_threshold, starts[batch], sizes[batch]
                )
        for word in np.flatnonzero(sizes > _WORD_WIDTHS[-1]):
            span = slice(starts[word], starts[word] + sizes[word])
            symbols[span] = self._merge_alone(
                symbols[span], hashes[span], drop_threshold
            )

        is_unknown = symbols == self.size
        token_counts = (symbols != _TOMBSTONE).astype(np.int64)
        token_counts[is_unknown] += np.digitize(
            codepoints[is_unknown], [0x80, 0x800, 0x10000]
        )
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = codepoints[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return to_list_array(
            ids, np.diff(prefix_sums(token_counts)[prefix_sums(lengths)])
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode a batch of token id lists into texts."""
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        piece_bytes = self._spellings.take(
            np.minimum(flat_ids.view(np.uint32), self.size)
        )
        piece_lists = to_list_array(
            piece_bytes, ids.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(piece_lists, b"").to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
        return pa.array(texts, pa.string())

    def _merge_together(
        self,
        symbols: np.ndarray,
        hashes: np.ndarray,
        drop_threshold: int,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Apply merges to a batch of words, one per array column, updating ``symbols`` in place."""
        n_words = len(starts)
        rows = np.arange(-1, sizes.max() + 1)[:, None]
        filled = np.flatnonzero((rows >= 0) & (rows < sizes))
        source_index = (starts + rows).ravel()
        cells = np.full(len(source_index), self.size)
        cells[filled] = symbols[source_index[filled]]
        prev_cell = np.arange(len(cells)) - n_words
        next_cell = np.arange(len(cells)) + n_words
        queue = np.full(len(cells), _NO_ENTRY)

        def enqueue(
            left: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
        ) -> None:
            queue[left] = self._table.entries(left_ids, right_ids) | left << _FIELD_BITS

        pair_starts = np.flatnonzero((rows >= 0) & (rows < sizes - 1))
        enqueue(pair_starts, cells[pair_starts], cells[pair_starts + n_words])
        while len(
            best := (heads := queue.reshape(-1, n_words).min(axis=0))[
                heads != _NO_ENTRY
            ]
        ):
            left, piece = best >> _FIELD_BITS & _FIELD_MASK, best & _FIELD_MASK
            queue[left] = _NO_ENTRY
            accepted = np.flatnonzero(
                hashes[source_index[left]] * self._piece_keys[piece] >= drop_threshold
            )
            left, piece = left[accepted], piece[accepted]
            predecessor = prev_cell[left]
            right = next_cell[left]
            successor = next_cell[right]
            cells[left], cells[right], queue[right] = piece, _TOMBSTONE, _NO_ENTRY
            next_cell[left], prev_cell[successor] = successor, left
            enqueue(predecessor, cells[predecessor], piece)
            enqueue(left, piece, cells[successor])
        symbols[source_index[filled]] = cells[filled]

    def _merge_alone(
        self, symbols: np.ndarray, hashes: np.ndarray, drop_threshold: int
    ) -> list[int]:
        """Apply merges to a single word of any length using a heap, and return its symbols."""
        cells = [self.size, *symbols.tolist(), self.size]
        prev_cell = list(range(-1, len(cells)))
        next_cell = list(range(1, len(cells) + 1))
        queue: list[tuple[int, int, int]] = []

        def pair_at(left: int) -> int:
            return cells[left] << _FIELD_BITS | cells[next_cell[left]]

        def enqueue(left: int) -> None:
            if (pair := pair_at(left)) in self._merges:
                heapq.heappush(queue, (self._merges[pair][0], left, pair))

        for left in range(1, len(symbols)):
            enqueue(left)
        while queue:
            _, left, pair = heapq.heappop(queue)
            _, piece, piece_key = self._merges[pair]
            if (
                pair_at(left) == pair
                and hashes.item(left - 1) * piece_key % 2**64 >= drop_threshold
            ):
                right = next_cell[left]
                cells[left], cells[right] = piece, _TOMBSTONE
                next_cell[left], prev_cell[next_cell[right]] = next_cell[right], left
                enqueue(prev_cell[left])
                enqueue(left)
        return cells[1:-1]

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int, int]]:
        """A mapping from each mergeable symbol pair to its rank, piece id and piece hash key."""
        ranks = self._entries >> 2 * _FIELD_BITS
        pieces = self._entries & _FIELD_MASK
        fields = zip(ranks.tolist(), pieces.tolist(), self._piece_keys[pieces].tolist())
        return dict(zip(self._pairs.tolist(), fields, strict=True))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    dropout: float = DROPOUT,
    seed: int = 0,
    verify: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace the ``token_ids`` column; :func:`decode` restores the text.

    Without dropout the ids match SentencePiece's, except that U+2581 is encoded with byte fallback,
    whereas SentencePiece would convert it to a space. Use a different ``seed`` for each epoch.

    Null and empty texts produce no ids, and texts and words are never truncated. Rows with the same
    key and text get the same ids, and null is a valid key. All rows are preserved, and empty input
    returns an empty result.

    Args:
        verify: Decode the ids in the same task and add a ``round_trip`` column indicating whether
            the result matches the original text.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("the dropout rate must lie between 0 and 1")
    encode_batch = partial(vocabulary.encode, dropout=dropout)
    keys = xxhash64(lit(seed), key)
    if not verify:
        return docs.withColumn(
            "token_ids", map_texts(encode_batch, _TOKEN_IDS_TYPE, text_of(text), keys)
        )

    def encode_and_verify(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = encode_batch(texts, keys)
        is_match = pc.equal(vocabulary.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, is_match], _ROUND_TRIP_TYPE.names)

    encoded = docs.withColumn(
        "token_ids", map_texts(encode_and_verify, _ROUND_TRIP_TYPE, text_of(text), keys)
    )
    return encoded.withColumns(
        {name: col("token_ids")[name] for name in _ROUND_TRIP_TYPE.names}
    )


def decode(token_ids: str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id lists into text.

    A null list decodes to an empty string, and null, special or out-of-range ids are skipped.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    limit_arrow_batch_size(SparkSession.active())

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return arrow_udf(decode_batch, "string")(col(token_ids).try_cast("array<int>"))
