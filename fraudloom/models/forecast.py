"""Week-ahead forecast of daily transaction volume per city."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    when,
)

from fraudloom.fraud.sequences import with_city
from fraudloom.functions.times import day_of
from fraudloom.storage.scratch import pin

# Exponential decay factor applied per week of age when estimating a city's share of the volume.
_WEEKLY_DECAY = 0.9


def forecast_city_volume(
    transactions: DataFrame, terminals: DataFrame, week_start: date, training_weeks: int
) -> DataFrame:
    """Return the forecast, actual and previous-week counts per city for the seven days from `week_start`.

    The forecast is the linear trend of the bank's weekly total, times the weekday's share, times the city's share.
    Trend and weekday seasonality are pooled across cities, because most are too small and noisy to estimate either.
    Only the `training_weeks` before `week_start` are used for training.
    """
    first_day = week_start - timedelta(weeks=training_weeks)
    last_day = week_start + timedelta(days=6)
    day_offset = datediff(day_of(), lit(week_start))
    week = col("week")
    count = col("count")
    daily_counts_df = pin(
        with_city(transactions.filter(day_of().between(first_day, last_day)), terminals)
        .filter(col("city").isNotNull())
        .groupBy(
            "city",
            floor(day_offset / 7).alias("week"),
            pmod(day_offset, lit(7)).alias("weekday"),
        )
        .count()
    )

    # The least-squares fit of the weekly totals, evaluated at week 0, is a weighted sum of the counts.
    mean_week = -(training_weeks + 1) / 2
    sum_of_squares = training_weeks * (training_weeks**2 - 1) / 12
    trend_weight = 1 / training_weeks - (week - mean_week) * (
        mean_week / sum_of_squares if sum_of_squares else 0
    )
    training_df = daily_counts_df.filter(week < 0)
    decayed_count = F.sum(count * F.pow(_WEEKLY_DECAY, -week))
    scale = training_df.agg(
        greatest(F.sum(count * trend_weight), lit(0.0)) / decayed_count / F.sum(count)
    ).scalar()
    weekday_weights_df = training_df.groupBy("weekday").agg(
        F.sum(count).alias("weekday_weight")
    )
    city_weights_df = training_df.groupBy("city").agg(
        decayed_count.alias("city_weight")
    )

    observed_df = daily_counts_df.groupBy("city", "weekday").agg(
        F.sum(when(week == 0, count)).alias("actual_count"),
        F.sum(when(week == -1, count)).alias("last_week_count"),
    )
    return (
        city_weights_df.withColumn("weekday", explode(lit(list(range(7)))))
        .join(weekday_weights_df, "weekday", "left")
        .join(observed_df, ["city", "weekday"], "left")
        .fillna(0)
        .select(
            "city",
            date_add(lit(week_start), "weekday").alias("trans_day"),
            "actual_count",
            "last_week_count",
            F.round(col("city_weight") * col("weekday_weight") * scale, 3).alias(
                "forecast_count"
            ),
        )
    )
