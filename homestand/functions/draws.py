"""Deterministic pseudo-random values computed by hashing row keys, stable across partitioning and task retries."""


def hash_uniform(seed: int, *keys: str) -> str:
    """Hash the seed and keys to a uniform value in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({seed:d}L, {', '.join(keys)}), 11) / {2**53}D)"
    )


def hash_bucket(n_buckets: int, seed: int, *keys: str) -> str:
    """Hash the seed and keys to a uniformly distributed bucket index in ``[0, n_buckets)``."""
    return f"CAST({n_buckets:d} * {hash_uniform(seed, *keys)} AS INT)"
