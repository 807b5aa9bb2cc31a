"""Reproducible, hash-based client sampling and hold-out splits.

Membership depends only on the client ID and a seed, so it needs no shuffle, no
driver-side list of clients, and gives the same answer on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_clients(profile: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every row of a reproducible client sample, decided by a seeded hash of the client ID."""
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("client_id")), F.lit(buckets))
    return profile.where(h < F.lit(int(fraction * buckets)))


def hold_out(client: Column, fraction: float = 0.3, seed: int = 7) -> Column:
    """True for a reproducible ``fraction`` of clients, chosen from the client ID alone."""
    buckets = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), client), F.lit(buckets)) < F.lit(int(fraction * buckets))
