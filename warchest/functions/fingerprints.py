"""SQL expressions for row hashes and deterministic IDs."""

from __future__ import annotations

from collections.abc import Iterable


def fingerprint(columns: Iterable[str]) -> str:
    """Return a null-safe 128-bit hash of ``columns``.

    A single 64-bit hash would collide across billions of rows; with two, the collision probability for a trillion rows
    is below 1 in 10^14. Spark's hash functions skip nulls, so a separator before each column preserves its position.
    """
    hash_args = "".join(f", 0, {column}" for column in columns)
    return (
        f"named_struct('high', xxhash64(1{hash_args}), 'low', xxhash64(2{hash_args}))"
    )


def stable_id(columns: Iterable[str]) -> str:
    """Return a deterministic 32-character hex ID derived from the values of ``columns``."""
    return f"left(sha2(to_json(struct({', '.join(columns)})), 256), 32)"
