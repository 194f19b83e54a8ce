"""Joining a large keyed frame to a small per-key frame without a hot task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ways a hot key is split when the small side is not broadcast.
DEFAULT_SALT_BUCKETS = 32


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on``, spreading each key over ``buckets`` tasks.

    Used where the key is coarse (a zone) and one key may hold a large share
    of ``big``.  Every big row gets a salt in ``[0, buckets)`` from a hash of
    its columns and the small side is copied once per salt, so each big row
    meets exactly one copy of its match.  A retried task gives each row the
    same salt again.  When the small side is broadcast the salt
    only costs ``buckets`` copies of it; when it is not, a hot key's rows
    are shuffled to ``buckets`` different tasks instead of one.  ``how`` is
    ``inner`` or ``left`` (big on the left).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = list(on)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(buckets)).cast("int"))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copies, keys + ["_salt"], how).drop("_salt")
