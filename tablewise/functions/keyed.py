"""Reproducible randomness derived from row keys.

A row's random draw depends only on its key, the seed and a salt, never on
partitioning, row order or the number of executors:

    h = first 13 hex digits of md5(seed ':' key ':' salt), as an integer
    u = (h + 0.5) / 2^52            -- uniform on (0, 1)

A standard normal draw uses the Box-Muller transform on two such uniforms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def keyed_hash_uniform(text: Column) -> Column:
    """Uniform (0, 1) draw from the md5 of an already-built key text."""
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def keyed_uniform(key: Column, seed: int = 42, salt: str = "") -> Column:
    """Uniform (0, 1) draw for ``key`` (text of ``seed:key:salt``)."""
    text = F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(salt))
    return keyed_hash_uniform(text)


def keyed_normal(key: Column, seed: int, salt_a: str, salt_b: str) -> Column:
    """Standard normal draw for ``key`` from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform(key, seed, salt_a)
    u2 = keyed_uniform(key, seed, salt_b)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
