"""Join helpers that handle oversized lookup tables and skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, col

from pulsecard.operators.sizes import estimate_size_bytes

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup's file size is at most ``max_bytes``.

    Larger lookups, and those of unknown size, fall back to a regular shuffle join.
    """
    return broadcast(lookup) if estimate_size_bytes(lookup) <= max_bytes else lookup


def prepare_and_broadcast_lookup(
    lookup: DataFrame, prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like :func:`broadcast_if_small`, but first group or deduplicate the lookup with ``prepare``.

    A lookup small enough to broadcast is coalesced to one partition, which avoids a shuffle.
    """
    if estimate_size_bytes(lookup) > BROADCAST_LIMIT_BYTES:
        return prepare(lookup)
    return broadcast(prepare(lookup.coalesce(1)))


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join two large tables on an integer key that may be heavily skewed in ``rows``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides were shuffled for
    the join itself and no later operator relies on that partitioning. An aggregation on the same
    key, before or after, silently disables the split. Joining on the keys' bitwise complements
    matches the same rows under a partitioning no other operator shares, so AQE can always split.

    Args:
        within: Additional join keys, compared with null-safe equality.
    """
    aliases = {name: f"_other_{name}" for name in (key, *within)}
    key_condition = bitwise_not(key) == bitwise_not(aliases[key])
    extra_conditions = [col(name).eqNullSafe(col(aliases[name])) for name in within]
    joined = rows.join(
        other.withColumnsRenamed(aliases), [key_condition, *extra_conditions], how
    )
    return joined.drop(*aliases.values())


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``rows``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
