"""Bitmap packing, which deduplicates rows while shuffling only a fraction of them.

The rows of a survey differ mainly in the question and its answer. Packing the questions into a
bitmap leaves one row per distinct answer value, about a seventh as many, before the shuffle.
Setting a bit is idempotent, so duplicates are removed along the way: packing and then unpacking is
equivalent to ``distinct()``.

The expressions here have one term per question. They are built as SQL strings, which Spark parses
in a single call, and interpolate only integers and column names.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

# Leave the sign bit of a bigint unused so that every mask is positive.
WORD_BITS = 63


class Bitmap:
    """Encodes subsets of a fixed set of integers in one or more bigint columns.

    Args:
        column: The column to pack into the bitmap and unpack from it.
        members: The column's allowed values; any other values are dropped.
    """

    def __init__(self, column: str, members: Sequence[int]) -> None:
        self.column = column
        self.members = list(members)
        self._bits: dict[str, dict[int, int]] = {}
        for position, member in enumerate(self.members):
            word, offset = divmod(position, WORD_BITS)
            self._bits.setdefault(f"{column}_bits_{word}", {})[member] = 1 << offset
        self.words = list(self._bits)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the column with a bitmap in which only its value's bit is set."""
        words = {word: expr(sql) for word, sql in self.encode_sql().items()}
        return df.withColumns(words).drop(self.column)

    def encode_sql(self) -> dict[str, str]:
        """Return the SQL expression that :meth:`encode` uses for each bitmap column."""
        words = {}
        for word, bits in self._bits.items():
            cases = " ".join(
                f"WHEN {member:d}L THEN {bit}L" for member, bit in bits.items()
            )
            words[word] = f"CASE {self.column} {cases} ELSE 0L END"
        return words

    def merge(
        self, packed: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Group by ``keys`` and combine each group's bitmaps with bitwise OR."""
        bitmap_aggs = [bit_or(word).alias(word) for word in self.words]
        return packed.groupBy(*keys).agg(*bitmap_aggs, *extra_aggs)

    def pack(self, df: DataFrame) -> DataFrame:
        """Group by all other columns and pack the column's values into one bitmap per group."""
        return self.merge(
            self.encode(df), [name for name in df.columns if name != self.column]
        )

    def subtract(self, packed: DataFrame, other: DataFrame) -> DataFrame:
        """Remove the members of ``other`` from ``packed``, matching on all non-bitmap columns."""
        keys = [name for name in packed.columns if name not in self.words]
        renamed = other.withColumnsRenamed(
            {word: f"known_{word}" for word in self.words}
        )
        remaining_bits = (
            expr(f"bit_or({word}) & ~coalesce(bit_or(known_{word}), 0L)").alias(word)
            for word in self.words
        )
        combined = packed.unionByName(renamed, allowMissingColumns=True)
        return (
            combined.groupBy(*keys)
            .agg(*remaining_bits)
            .where(f"{self.count_sql()} > 0")
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Explode each bitmap into one row per member it contains."""
        exploded = packed.withColumn(self.column, expr(self.unpack_sql()))
        return exploded.where(col(self.column).isNotNull()).drop(*self.words)

    def unpack_sql(self) -> str:
        """Return SQL that emits one row per member: its value if its bit is set, otherwise null."""
        elements = ", ".join(
            f"if({word} & {bit}L = 0, NULL, {member:d}L)"
            for word, bits in self._bits.items()
            for member, bit in bits.items()
        )
        return f"explode(array({elements}))"

    def count_sql(self, members: Iterable[int] | None = None) -> str:
        """Return SQL that counts how many of ``members`` (default: all) a row's bitmap contains.

        A member listed twice is counted twice.
        """
        weights = Counter(self.members if members is None else members)
        masks = Counter()
        for word, bits in self._bits.items():
            for member in bits.keys() & weights.keys():
                masks[word, weights[member]] |= bits[member]
        terms = (
            f"{weight} * bit_count({word} & {mask}L)"
            for (word, weight), mask in masks.items()
        )
        return f"({' + '.join(terms) or 0})"


# For questions that aren't known in advance: each block of consecutive ids has its own bitmap.
BLOCK_BITMAP = Bitmap("slot", range(32))


def encode_question_blocks(df: DataFrame) -> DataFrame:
    """Split ``question_id`` into ``block`` and the ``slot`` that :data:`BLOCK_BITMAP` packs."""
    block_cols = {"block": expr("question_id & ~31"), "slot": expr("question_id & 31")}
    return df.withColumns(block_cols).drop("question_id")


def decode_question_blocks(df: DataFrame) -> DataFrame:
    """Restore ``question_id``; the inverse of :func:`encode_question_blocks`."""
    return df.withColumn("question_id", col("block") + col("slot")).drop(
        "block", "slot"
    )
