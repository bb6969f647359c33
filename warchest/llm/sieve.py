"""Bloom filter that drops non-matching rows before a shuffle join, using only built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from warchest.operators.rows import aggregate

# The Bloom filter has at most this many 64-bit words regardless of key count, so it is always safe to broadcast.
SIEVE_WORDS = 1 << 18


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to the rows whose ``join_keys`` may occur in ``build_df``.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007). Matching rows are never dropped, but false positives
    increase as ``build_df`` grows to millions of keys, so an exact join must follow. The key types must be the same on
    both sides.
    """
    key_hash = xxhash64(*join_keys).alias("_hash")
    word_index = f"pmod(_hash, {SIEVE_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = aggregate(
        build_df.select(key_hash),
        [f"{word_index} AS _word"],
        _bits=f"bit_or({bit_mask})",
    )
    might_contain = expr(f"_word = {word_index} AND (~_bits & ({bit_mask})) = 0")
    return (
        probe_df.select("*", key_hash)
        .join(broadcast(bloom_filter), might_contain)
        .select(*probe_df.columns)
    )
