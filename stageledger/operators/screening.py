"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match in a join."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The broadcast bitmap has at most 2 ** 20 words of 64 bits, regardless of the number of keys.
WORD_BITS = 20


def split_by_bloom_filter(
    rows: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    store: Callable[[DataFrame, str], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches for `keys_df` and definite non-matches.

    Each key sets one bit, chosen by hashing the `on` columns. The first result holds every match plus false positives,
    about one in seven at ten million keys, so an exact join must follow. Nulls are treated as values, and both sides
    must have the same key types. Pass `store` to materialise the bitmap once instead of recomputing it per consumer.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index = f"shiftrightunsigned({hash_sql}, {64 - WORD_BITS})"
    bit_index = f"int({hash_sql} & 63)"
    bitmap_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    if store:
        bitmap_df = store(bitmap_df, "bitmap")
    is_set = F.expr(f"{word_index} = _word AND getbit(_bits, {bit_index}) = 1")
    return rows.join(F.broadcast(bitmap_df), is_set, "semi"), rows.join(
        F.broadcast(bitmap_df), is_set, "anti"
    )
