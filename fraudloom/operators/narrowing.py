"""Bloom-filter-style join prefilters that identify rows with no match in another table without shuffling them.

The filter is a bitmap of key hashes, so the join keys must have the same types on both sides. There are no false
negatives, but a few false positives, and more as many millions of keys saturate the bitmap. An exact join must follow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in a bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 1 << 20


def narrowed(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose `keys` are in `lookup_df`, plus possible false positives."""
    return df.join(*_build_bitmap(lookup_df, keys), "left_semi")


def get_prefilter_rejects(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows that `narrowed` drops, whose `keys` are guaranteed not to be in `lookup_df`."""
    return df.join(*_build_bitmap(lookup_df, keys), "left_anti")


def add_prefilter_flag(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Add a `maybe_wanted` column that is true for the rows that `narrowed` keeps."""
    joined_df = df.join(*_build_bitmap(lookup_df, keys), "left")
    return joined_df.select(
        *df.columns, col("bitmap_word").isNotNull().alias("maybe_wanted")
    )


def _build_bitmap(
    lookup_df: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, Column]:
    """Return the broadcast bitmap and a join condition that matches a row to the word in which its bit is set."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias("bitmap_place")).agg(
        bit_or(bitmask).alias("bitmap_word")
    )
    return broadcast(bitmap_df), (word_index == col("bitmap_place")) & (
        bitmask.bitwiseAND(col("bitmap_word")) != 0
    )
