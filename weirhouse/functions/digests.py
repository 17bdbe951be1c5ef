"""Hash digests for comparing sets of rows without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, lit, struct, xxhash64


def set_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent 128-bit hash. Input rows must be distinct."""
    high, low = (bit_xor(xxhash64(lit(seed), *columns)) for seed in (1, 2))
    return struct(high.alias("high"), low.alias("low"))
