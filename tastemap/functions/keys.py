"""Deterministic sampling keys and fixed-point similarity weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed written in front of the ids when hashing for the per-key cap.
DEFAULT_SEED = 42
# Similarities are published with this many decimals (rounded half-up).
SIM_DECIMALS = 6
_SCALE = 10 ** SIM_DECIMALS


def sample_key(user: Column, item: Column, seed: int = DEFAULT_SEED) -> Column:
    """Lowercase hex MD5 of 'SEED:USER:ITEM'; ordering by it is a seeded shuffle.

    Being a pure function of the rating's ids, it keeps the cap repeatable
    and independent of partitioning or arrival order.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), user.cast("string"),
                             item.cast("string")))


def rounded(value: Column) -> Column:
    """Round a similarity half-up to the published number of decimals."""
    return F.round(value, SIM_DECIMALS)


def weight_of(sim: Column) -> Column:
    """Integer weight of a rounded similarity: sim * 10^6 as a bigint.

    Weighted means computed as sum(w * r) / sum(w) over these integers are
    exact for star ratings, so scores do not depend on summation order and
    equal the formula over the rounded similarities.
    """
    return F.round(sim * F.lit(_SCALE), 0).cast("bigint")


def weight_to_sim(weight: Column) -> Column:
    """The published similarity of an integer weight."""
    return weight / F.lit(float(_SCALE))
