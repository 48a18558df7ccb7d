"""Skew-tolerant window functions for keys with any number of rows.

A standard window sends all rows of a key to one task, and a pooled company card can hold a third of the table.
`SlicedOrder` range-partitions such a hot key into consecutive slices of bounded size, evaluates the window per slice,
and carries the boundary state (the last few rows, or the running totals) forward to later slices.

Slice boundaries are sampled, but they only affect partitioning. Every row is processed, and the results are the same
for any boundaries. Keys too small to be split go through a single ordinary shuffle and sort.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lag,
    lit,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from fraudloom.operators.skew import (
    SAMPLES_PER_SLICE,
    estimate_size_bytes,
    compute_slice_size,
)
from fraudloom.storage.scratch import pin

DEFAULT_REACH = 4

# Slice lookup takes one broadcast join per stride, each narrowing the candidate range by a factor of `_FAN_OUT`.
_FAN_OUT = 16
_STRIDES = [_FAN_OUT**level for level in reversed(range(5))]
_SLICE = "_slice"
_LARGEST_BROADCAST_BYTES = 8 << 20

Transform = Callable[[DataFrame], DataFrame]


def previous(column: str, offset: int = 1) -> str:
    """Return the name that `SlicedOrder.with_previous` uses for `column` lagged by `offset` rows."""
    return f"prev{offset}_{column}" if offset else column


@dataclass(frozen=True)
class SlicedOrder:
    """An ascending ordering by `order` within `keys`. Tied rows share a slice and their order is nondeterministic.

    `cuts` holds the slice boundaries, with one row per slice except each key's first: the keys, the slice number
    `_cut`, its lower bound `_start`, and the overlap start `_lend_from`, which is the sort key of the sampled row
    `reach` positions earlier. `most_cuts` is the maximum number of boundaries for any key.
    """

    keys: list[str]
    order: list[str]
    reach: int = DEFAULT_REACH
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Transform | None = None,
        reach: int = DEFAULT_REACH,
    ) -> "SlicedOrder":
        """Sample slice boundaries from a materialized `table`, applying the row-wise transform `prepare` if given.

        `reach` is the maximum lag that `with_previous` will support.
        """
        keys = list(keys)
        order = list(order)
        slice_size = compute_slice_size(table)
        if slice_size is None:
            return cls(keys, order, reach)
        stride = max(min(SAMPLES_PER_SLICE, slice_size), reach + 1)
        sample_df = table.sample(min(stride / slice_size, 1.0), seed=0)
        sample_df = prepare(sample_df) if prepare else sample_df
        window = Window.partitionBy(*keys).orderBy("_start")
        cuts = (
            sample_df.dropna(subset=keys)
            .select(
                *keys,
                struct(*order)
                .cast(sample_df.select(order).schema.toNullable())
                .alias("_start"),
            )
            .distinct()
            .withColumns(
                {
                    "_cut": row_number().over(window),
                    "_lend_from": lag("_start", reach).over(window),
                }
            )
            .filter(col("_cut") % stride == 0)
            .withColumn("_cut", (col("_cut") / stride).cast("int"))
        )
        arrow_cuts = cuts.toArrow()
        if not arrow_cuts.num_rows:
            return cls(keys, order, reach)
        max_cuts = max(arrow_cuts["_cut"].to_pylist())
        return cls(
            keys,
            order,
            reach,
            table.sparkSession.createDataFrame(arrow_cuts, cuts.schema.toNullable()),
            max_cuts,
        )

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], depth: int = 1
    ) -> DataFrame:
        """Add lags 1 through `depth` of each of `columns`, named by `previous`.

        Each slice receives overlap rows copied from the preceding slice, starting at `_lend_from`. The overlap is
        sufficient as long as `df` still contains the rows the ordering was fitted on; if it falls short, the job
        fails rather than return incorrect lags.
        """
        if depth > self.reach:
            raise ValueError(
                f"cannot look {depth} rows back in an order fitted with a reach of {self.reach}"
            )
        window = self._window()
        offsets = range(1, depth + 1)
        lags = {
            previous(column, n): lag(column, n).over(window)
            for column in columns
            for n in offsets
        }
        if self.cuts is None:
            return df.withColumns(lags)

        overlap_starts = self.cuts.select(
            *self.keys, (col("_cut") - 1).alias(_SLICE), "_lend_from"
        )
        slice_offsets = when(
            struct(*self.order) >= col("_lend_from"), lit([0, 1])
        ).otherwise(lit([0]))
        overlapping = (
            self._with_slice(df)
            .join(broadcast(overlap_starts), [*self.keys, _SLICE], "left")
            .withColumn("_lent", explode(slice_offsets))
            .withColumn(_SLICE, col(_SLICE) + col("_lent"))
        )
        lacks_overlap = (col(_SLICE) > 0) & lag(_SLICE, depth).over(window).isNull()
        overlap_error = raise_error(
            "rows were removed between fitting a sliced order and using it"
        )
        return (
            self._spread(overlapping)
            .withColumns({**lags, "_short": lacks_overlap})
            .filter(
                when(col("_lent") == 1, False)
                .when(col("_short"), overlap_error)
                .otherwise(True)
            )
            .drop("_lend_from", "_lent", "_short")
        )

    def with_running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        *,
        within: Sequence[str] = (),
        drawn_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add named running sums and maxima per key, including the current row and ignoring nulls.

        `within` lists non-null columns that further partition the window without an extra shuffle.

        If any key is split, `df` is materialized, so prune it to the required columns first. To avoid materializing
        it, pass a cheap-to-read version of the same rows as `drawn_from`, which is used for the per-slice totals.
        """
        measures = {
            name: (F.sum, _null_safe_add, value) for name, value in (sums or {}).items()
        }
        measures |= {
            name: (F.max, greatest, value) for name, value in (maxima or {}).items()
        }
        running_window = self._window(*within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_aggs = {
            name: agg(value).over(running_window)
            for name, (agg, _, value) in measures.items()
        }
        if self.cuts is None:
            return df.withColumns(slice_aggs)

        # Save the inputs in a struct, since an output column may overwrite the column it is computed from.
        values = struct(
            *(value.alias(name) for name, (_, _, value) in measures.items())
        )
        df = self._spread(self._with_slice(df)).withColumns(
            {**slice_aggs, "_values": values}
        )
        if drawn_from is None:
            df = source = pin(df)
        else:
            source = drawn_from.withColumn("_values", values)
        group_cols = [*self.keys, *within]
        prior_slices = (
            Window.partitionBy(*group_cols)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_aggs = struct(
            *(
                agg(name).over(prior_slices).alias(name)
                for name, (agg, _, _) in measures.items()
            )
        )
        carryover = (
            self._with_slice(self._of_cut_keys(source))
            .groupBy(*group_cols, _SLICE)
            .agg(
                *(
                    agg(col("_values")[name]).alias(name)
                    for name, (agg, _, _) in measures.items()
                )
            )
            .select(*group_cols, _SLICE, prior_aggs.alias("_before"))
        )
        # The slice count is bounded but the `within` cardinality is not, so check the size before broadcasting.
        carryover = pin(carryover) if within else carryover
        can_broadcast = (
            not within or estimate_size_bytes(carryover) <= _LARGEST_BROADCAST_BYTES
        )
        merged_aggs = {
            name: merge(col("_before")[name], col(name))
            for name, (_, merge, _) in measures.items()
        }
        joined = df.join(
            broadcast(carryover) if can_broadcast else carryover,
            [*group_cols, _SLICE],
            "left",
        )
        return joined.withColumns(merged_aggs).drop("_before", "_values")

    def with_position(
        self,
        df: DataFrame,
        name: str,
        *,
        within: Sequence[str] = (),
        drawn_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add a 1-based row number per key. See `with_running` for the options."""
        return self.with_running(
            df, sums={name: lit(1)}, within=within, drawn_from=drawn_from
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on the keys, replicating `lookup_df` per slice to preserve the partitioning of `df`."""
        if self.cuts is None:
            return df.join(lookup_df, self.keys, how)
        last_slices = self.cuts.groupBy(*self.keys).agg(F.max("_cut").alias("_cut"))
        replicated = (
            lookup_df.join(broadcast(last_slices), self.keys, "left")
            .withColumn(_SLICE, explode(sequence(lit(0), coalesce("_cut", lit(0)))))
            .drop("_cut")
        )
        return self._with_slice(df).join(replicated, [*self.keys, _SLICE], how)

    def by_size(self, df: DataFrame, whole: Transform, cut: Transform) -> DataFrame:
        """Apply `whole` to unsplit keys and `cut` to the materialized rows of split keys, then union the results."""
        if self.cuts is None:
            return whole(df)
        unsplit_df = whole(df.join(self._cut_keys(), self.keys, "left_anti"))
        return unsplit_df.unionByName(
            cut(pin(self._of_cut_keys(df))).select(unsplit_df.columns)
        )

    @staticmethod
    def release(df: DataFrame) -> DataFrame:
        """Drop the slice column, which the other methods keep so that successive steps share one shuffle."""
        return df.drop(_SLICE)

    def _window(self, *within: str) -> WindowSpec:
        partition_cols = self.keys if self.cuts is None else [*self.keys, _SLICE]
        return Window.partitionBy(*partition_cols, *within).orderBy(*self.order)

    def _spread(self, df: DataFrame) -> DataFrame:
        # Repartition explicitly, because a window would also accept input partitioned by the keys alone.
        return df.repartition(*self.keys, _SLICE)

    def _cut_keys(self) -> DataFrame:
        return broadcast(self.cuts.filter(col("_cut") == 1).select(*self.keys))

    def _of_cut_keys(self, df: DataFrame) -> DataFrame:
        return df.join(self._cut_keys(), self.keys, "left_semi")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign slices by coarse-to-fine lookup. Unsplit keys and rows before a key's first boundary get slice 0."""
        if _SLICE in df.columns:
            return df
        df = df.withColumns({"_position": struct(*self.order), _SLICE: lit(0)})
        for stride in (stride for stride in _STRIDES if stride <= self.most_cuts):
            offset = col("_cut") % (stride * _FAN_OUT)
            boundaries = (
                self.cuts.filter((offset > 0) & (offset % stride == 0))
                .groupBy(*self.keys, (col("_cut") - offset).alias(_SLICE))
                .agg(sort_array(collect_list("_start")).alias("_starts"))
            )
            slice_id = col(_SLICE) + stride * _binary_search_starts(
                0, min(self.most_cuts // stride, _FAN_OUT - 1)
            )
            df = df.join(broadcast(boundaries), [*self.keys, _SLICE], "left")
            df = df.withColumn(_SLICE, slice_id).drop("_starts")
        return df.drop("_position")


def _binary_search_starts(low: int, high: int) -> Column:
    """Build a binary search expression that counts the sorted `_starts` at or before `_position`."""
    if low == high:
        return lit(low)
    mid = (low + high) // 2
    search_right = get("_starts", mid) <= col("_position")
    return when(search_right, _binary_search_starts(mid + 1, high)).otherwise(
        _binary_search_starts(low, mid)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
