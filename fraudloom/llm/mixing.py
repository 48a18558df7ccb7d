"""Corpus sampling to match target token shares across several dimensions, using iterative proportional fitting.

Tokens are summed per *cell*, a combination of labels such as source, language and topic. Each sweep rescales the
cells' sampling rates to match each dimension's marginals in turn (Deming and Stephan, 1940). Sampling is without
replacement, so probabilities are capped at 1 and other cells compensate. All steps are Spark expressions.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    size,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from fraudloom.llm.tables import (
    Workspace,
    materialize,
    pack,
    unpack,
    sanitized_text,
    split_words,
)
from fraudloom.operators.skew import join_dimension

log = logging.getLogger(__name__)

# Up to this many cells are raked in one task with no shuffle. Larger inputs use equivalent aggregations and joins.
FEW_CELLS = 100_000
_SWEEPS_PER_JOB = 4
# Rate for cells that are sampled in full regardless of the other dimensions' targets.
_HIGHEST_RATE = 1e12


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to a power of each label's token count: 1 keeps the distribution, 0 is uniform."""

    exponent: float


Target = TemperatureTarget | Mapping[str | None, float]


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    *,
    labels: Mapping[str, Column] | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Annotate every row with its labels, `n_tokens`, calibrated sampling `probability` and a `sampled` flag.

    `targets` maps each dimension to relative weights by label, or to a `TemperatureTarget`. A dimension is the column
    of that name, unless `labels` provides an expression for it. The expected sample size is `token_share` of all
    `tokens`, which defaults to the word count.

    Null is treated as a regular label. Labels with no weight or no tokens are never sampled, and weights with no
    matching documents are ignored. A null text or count is zero tokens. The random draw depends only on `doc_id`,
    `text` and `seed`, so it is deterministic across task retries, and duplicate rows get the same outcome.
    """
    labels = dict(labels or {})
    tokens = size(split_words(sanitized_text())) if tokens is None else tokens
    df = pack(
        documents,
        labels=array(*(labels.get(name, col(name)).cast("string") for name in targets)),
        n_tokens=greatest(tokens.cast("long"), lit(0)),
        draw=shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53,
    )
    cells = rake(
        df.groupBy("labels").agg(F.sum("n_tokens").alias("tokens")),
        list(targets.values()),
        token_share,
    )
    cell_key = coalesce(to_json("labels"), lit("")).alias("cell")
    df = join_dimension(
        df.select("*", cell_key),
        cells.select(cell_key, "probability"),
        "cell",
        spread_by="draw",
    )
    derived_columns = {
        name: col("labels")[dim] for dim, name in enumerate(targets) if name in labels
    }
    df = df.withColumns(
        {**derived_columns, "sampled": col("draw") < col("probability")}
    )
    return unpack(df, *derived_columns, "n_tokens", "probability", "sampled")


def rake(
    cells: DataFrame,
    targets: list[Target],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
) -> DataFrame:
    """Fit a sampling `probability` for each cell (a `labels` array and its `tokens` count) to meet all targets.

    A label with fewer tokens than its target is sampled in full. If the targets conflict, or the fit does not converge
    to within `tolerance` after `max_sweeps`, a warning is logged and the last dimension takes precedence.
    """
    if not targets or not 0 <= token_share <= 1:
        raise ValueError("give at least one dimension, and a token share from 0 to 1")
    dimensions = range(len(targets))
    with Workspace(cells.sparkSession) as workspace:
        keys = {
            f"label_{dim}": to_json(F.slice("labels", dim + 1, 1)) for dim in dimensions
        }
        cells = workspace.pin(cells.withColumns(keys))
        is_small = cells.count() <= FEW_CELLS
        cells, error, sweeps_per_job = (
            _with_token_targets(cells, targets, token_share, is_small),
            math.inf,
            _SWEEPS_PER_JOB if is_small else 1,
        )
        for _ in range(0, max_sweeps, sweeps_per_job):
            for _ in range(sweeps_per_job):
                cells = cells.withColumn("misfit", lit(0.0))
                for dim in dimensions:
                    cells = (
                        _fit_dimension(cells, dim, is_small)
                        if is_small
                        else workspace.pin(_fit_dimension(cells, dim, is_small))
                    )
            cells = workspace.pin(cells) if is_small else cells
            prev_error, error = error, cells.agg(F.max("misfit")).first()[0] or 0.0
            if error <= tolerance or abs(prev_error - error) <= tolerance * error:
                break
        if error > tolerance:
            log.warning(
                "the target shares cannot all be met; one is missed by %.2f%%",
                100 * error,
            )
        return materialize(
            cells.select("labels", "tokens", _probability().alias("probability"))
        )


def _with_token_targets(
    cells: DataFrame, targets: list[Target], token_share: float, is_small: bool
) -> DataFrame:
    """Add the target token count for each of a cell's labels, and an initial sampling `rate`."""
    weights = []
    for dim, target in enumerate(targets):
        cells = _with_marginal_total(
            cells, dim, col("tokens"), f"supply_{dim}", is_small
        )
        weights.append(_weight(target, col("labels")[dim], col(f"supply_{dim}")))
    marginals = [col(f"supply_{dim}") for dim in range(len(targets))]
    # Prorate each label's weight across its cells so that it is counted only once.
    sums = (
        F.sum(try_divide(weight * col("tokens"), marginal))
        for weight, marginal in zip(weights, marginals)
    )
    n_tokens, *weight_sums = cells.agg(F.sum("tokens"), *sums).first()
    quotas = [
        weight * (token_share * n_tokens / total if total else 0)
        for weight, total in zip(weights, weight_sums)
    ]
    exhausted = array_max(
        array(
            *(
                (quota >= marginal) & (quota > 0)
                for quota, marginal in zip(quotas, marginals)
            )
        )
    )
    capped = {
        f"goal_{dim}": least(quota, marginal)
        for dim, (quota, marginal) in enumerate(zip(quotas, marginals))
    }
    return cells.withColumns(
        {**capped, "rate": when(exhausted, _HIGHEST_RATE).otherwise(float(token_share))}
    )


def _weight(target: Target, label: Column, available_tokens: Column) -> Column:
    if isinstance(target, TemperatureTarget):
        return when(
            available_tokens > 0, F.pow(available_tokens, lit(target.exponent))
        ).otherwise(0.0)
    if min(target.values(), default=-1) < 0:
        raise ValueError("a dimension needs weights, and none may be negative")
    weight_map = create_map(
        *(lit(part) for item in target.items() if item[0] is not None for part in item)
    )
    label_weight = try_element_at(weight_map.cast("map<string, double>"), label)
    return when(label.isNull(), float(target.get(None, 0))).otherwise(
        coalesce(label_weight, lit(0.0))
    )


def _fit_dimension(cells: DataFrame, dim: int, is_small: bool) -> DataFrame:
    cells = _with_marginal_total(
        cells, dim, _probability() * col("tokens"), "expected", is_small
    )
    quota = col(f"goal_{dim}")
    expected = col("expected")
    rate = least(
        coalesce(try_divide(col("rate") * quota, expected), lit(0.0)),
        lit(_HIGHEST_RATE),
    )
    max_error = greatest("misfit", F.abs(try_divide(expected, quota) - 1))
    return cells.withColumns({"rate": rate, "misfit": max_error}).drop("expected")


def _with_marginal_total(
    cells: DataFrame, dim: int, value: Column, name: str, is_small: bool
) -> DataFrame:
    """Add the sum of `value` over all cells with the same label in dimension `dim`."""
    label = f"label_{dim}"
    if is_small:
        return cells.coalesce(1).withColumn(
            name, F.sum(value).over(Window.partitionBy(label))
        )
    return join_dimension(
        cells,
        cells.groupBy(label).agg(F.sum(value).alias(name)),
        label,
        spread_by="labels",
    )


def _probability() -> Column:
    return least("rate", lit(1.0))
