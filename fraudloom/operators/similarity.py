"""An exact Jaccard similarity join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

With each set's members sorted by ascending frequency, two similar sets must share a member in their prefixes.
Candidate pairs are therefore joined on rare members only, and a member common to nearly all sets generates none.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fraudloom.operators.ordering import SlicedOrder
from fraudloom.operators.skew import join_dimension
from fraudloom.storage.scratch import Scratch

_BITMAP_WORDS = 2
_SETS_PER_TILE = 1_000


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, least_size: int = 1
) -> DataFrame:
    """Return all set pairs with Jaccard similarity >= `threshold`: `set_a` < `set_b`, `shared`, `similarity`.

    `memberships` has the non-null columns `set_id` and `member`; duplicates are ignored. No set is ever collected.
    """
    scratch = Scratch(memberships.sparkSession)
    members = scratch.pin(memberships.select("set_id", "member").distinct())
    prefixes = scratch.pin(_build_prefixes(members, threshold, least_size))
    candidates = scratch.pin(_generate_candidate_pairs(prefixes, threshold))
    union_size = col("sizes") - col("shared")
    return (
        join_dimension(
            members.toDF("smaller", "member"),
            candidates,
            "smaller",
            "inner",
            spread_by="member",
        )
        .join(members.toDF("larger", "member"), ["larger", "member"])
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= _ceil_fraction(union_size, threshold))
        .select(
            least("smaller", "larger").alias("set_a"),
            greatest("smaller", "larger").alias("set_b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _build_prefixes(
    members: DataFrame, threshold: Fraction, least_size: int
) -> DataFrame:
    """Return each set's prefix members with its `size`, its `bitmap` and the inclusive suffix length `left`."""
    bit_idx = pmod(xxhash64("member"), lit(64 * _BITMAP_WORDS)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    words = (
        bit_or(when(shiftright(bit_idx, 6) == word, mask).otherwise(0))
        for word in range(_BITMAP_WORDS)
    )
    set_stats = members.groupBy("set_id").agg(
        F.count("*").alias("size"), array(*words).alias("bitmap")
    )
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))

    def with_frequency(df: DataFrame) -> DataFrame:
        return join_dimension(df, frequencies, "member", "inner", spread_by="set_id")

    frequency_order = SlicedOrder.fit(
        members, ["set_id"], ["frequency", "member"], prepare=with_frequency
    )
    ranked = frequency_order.with_position(with_frequency(members), "place")
    return (
        frequency_order.join(ranked, set_stats.filter(col("size") >= least_size))
        .withColumn("left", col("size") - col("place") + 1)
        .filter(
            (col("frequency") > 1)
            & (col("left") >= _ceil_fraction(col("size"), threshold))
        )
        .select("member", struct("size", "set_id", "left", "bitmap").alias("entry"))
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass the prefix, positional and bitmap filters, without comparing full sets."""
    # Sets of sizes m and n meet the threshold if their overlap is at least this fraction of m + n.
    overlap_ratio = threshold / (1 + threshold)
    small, large = col("small"), col("large")
    smaller = prefixes.toDF("member", "small").filter(
        small["left"] >= _ceil_fraction(2 * small["size"], overlap_ratio)
    )

    # Salt members shared by many sets into tiles so that no single task compares all of their pairs.
    tile_counts = smaller.groupBy("member").agg(
        ceil(F.count("*") / _SETS_PER_TILE).alias("tiles")
    )
    salted = join_dimension(smaller, tile_counts, "member", "inner", spread_by="small")
    replicated = join_dimension(
        prefixes.toDF("member", "large"),
        tile_counts,
        "member",
        "inner",
        spread_by="large",
    )
    salted = salted.withColumn("tile", pmod(xxhash64(small["set_id"]), "tiles"))
    replicated = replicated.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )

    size_sum = small["size"] + large["size"]
    min_overlap = _ceil_fraction(size_sum, overlap_ratio)
    # The Hamming distance between the bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming = sum(
        bit_count(small["bitmap"][w].bitwiseXOR(large["bitmap"][w]))
        for w in range(_BITMAP_WORDS)
    )
    return (
        salted.join(replicated, ["member", "tile"])
        .filter(
            (least(small["left"], large["left"]) >= min_overlap)
            & (hamming <= size_sum - 2 * min_overlap)
            & (small < large)
        )
        .select(
            small["set_id"].alias("smaller"),
            large["set_id"].alias("larger"),
            size_sum.alias("sizes"),
        )
        .distinct()
    )


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Return `ceil(count * ratio)` using exact integer arithmetic."""
    return call_function(
        "div", count * ratio.numerator + ratio.denominator - 1, lit(ratio.denominator)
    )
