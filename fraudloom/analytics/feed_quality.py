"""Data quality checks for the feeds and master data, and reconciliation of delivered lines."""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    inline,
    isnull,
    length,
    lit,
    sequence,
    split,
    stack,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructField

from fraudloom.functions.banking import total_amount
from fraudloom.functions.times import day_of
from fraudloom.operators import quality
from fraudloom.operators.merge import (
    is_distinct_from,
    get_first_versions,
    get_rows_to_insert,
)
from fraudloom.operators.staging import FeedBatch
from fraudloom.schemas import LONG, PRIMARY_KEYS, TEXT, schema
from fraudloom.session import create_small_df
from fraudloom.sources import manifest
from fraudloom.sources.feeds import FEEDS, Feed
from fraudloom.sources.inbox import TableInbox
from fraudloom.sources.master import MasterData


def find_invalid_feed_keys(inbox: TableInbox) -> DataFrame:
    """Find null and duplicate keys in each accepted file, whether or not their rows are otherwise valid."""

    def find_violations(feed: Feed) -> DataFrame:
        parsed_keys = [
            field.parsed() for field in feed.fields if field.name in feed.keys
        ]
        key_columns = dict(zip(["key_text", "key_date"], parsed_keys))
        df = inbox.raw(feed, inbox.files()).withColumns(key_columns)
        return quality.find_primary_key_violations(
            df, list(key_columns), ["file_id"]
        ).withColumn("kind", lit(feed.kind))

    violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(find_violations, FEEDS),
    )
    return violations.select(
        "file_id", "key_text", "key_date", "kind", "problem", "row_count"
    )


def find_invalid_feed_values(inbox: TableInbox) -> DataFrame:
    """Find values in accepted files that are too long, unparseable or out of range for their column."""
    violations = (
        quality.find_domain_violations(inbox.raw(feed, inbox.files()), feed.fields)
        for feed in FEEDS
    )
    return reduce(DataFrame.union, violations)


def find_orphan_records(master: MasterData) -> DataFrame:
    """Find accounts with no client and cards with no account. Each foreign key is checked independently."""
    orphan_accounts = quality.find_foreign_key_violations(
        master.accounts, "client", master.clients, "client_id"
    )
    orphan_cards = quality.find_foreign_key_violations(
        master.cards, "account_num", master.accounts, "account_num"
    )
    return (
        orphan_accounts.select(lit("bank_accounts"), "account_num", "client")
        .union(orphan_cards.select(lit("bank_cards"), "card_num", "account_num"))
        .toDF("child_table", "child_key", "missing_key")
    )


def reconcile(batch: FeedBatch, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the invalid, conflicting, duplicate, already loaded and inserted lines in each transactions file."""

    def tag_outcome(df: DataFrame, outcome: str, line_count: Column) -> DataFrame:
        return df.select(
            "file_id",
            lit(outcome).alias("outcome"),
            line_count.cast("long").alias("lines"),
            "amt",
        )

    def count_lines(*outcomes: str) -> Column:
        return coalesce(
            F.sum(when(col("outcome").isin(*outcomes), col("lines"))), lit(0)
        )

    non_conflicting = batch.groups.filter(~col("conflicting"))
    outcome_dfs = [
        tag_outcome(
            manifest.accepted(files, batch.feed).withColumn("amt", lit(None)),
            "listed",
            lit(0),
        ),
        tag_outcome(batch.lines.filter(col("reason").isNotNull()), "invalid", lit(1)),
        tag_outcome(batch.groups.filter("conflicting"), "conflicting", col("copies")),
        tag_outcome(
            non_conflicting.filter(col("copies") > 1), "repeated", col("copies") - 1
        ),
        tag_outcome(non_conflicting, "staged", lit(1)),
        tag_outcome(
            get_rows_to_insert(batch.staged(), stored, batch.feed.keys),
            "inserted",
            lit(1),
        ),
    ]
    return (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy("file_id")
        .agg(
            count_lines("invalid", "conflicting", "repeated", "staged").alias(
                "line_count"
            ),
            count_lines("invalid").alias("invalid_lines"),
            count_lines("conflicting").alias("conflicting_lines"),
            count_lines("repeated").alias("repeated_lines"),
            (count_lines("staged") - count_lines("inserted")).alias("known_lines"),
            count_lines("inserted").alias("inserted_lines"),
            total_amount(col("outcome") == "inserted").alias("inserted_amt"),
        )
    )


def find_ignored_corrections(batch: FeedBatch, stored: DataFrame) -> DataFrame:
    """Find staged transactions that differ from the version retained by the insert-only table."""
    attributes = batch.feed.attributes
    staged = batch.staged()
    existing = stored.join(staged, "trans_id", "left_semi").select(
        "trans_id", *attributes, lit(0).alias("load_order")
    )
    first_versions = get_first_versions(
        existing.unionByName(staged.drop("file_id")), ["trans_id"]
    )
    changed_columns = (
        when(is_distinct_from(col("kept")[name], col(name)), name)
        for name in attributes
    )
    return (
        staged.join(
            first_versions.select("trans_id", struct(*attributes).alias("kept")),
            "trans_id",
        )
        .filter(is_distinct_from(col("kept"), struct(*attributes)))
        .select(
            "file_id",
            "trans_id",
            concat_ws(",", *changed_columns).alias("changed_columns"),
            col("kept.amt").alias("kept_amt"),
            col("amt").alias("sent_amt"),
        )
    )


def build_delivery_calendar(inbox: TableInbox, grace_days: int = 1) -> DataFrame:
    """Return the delivery status (on time, late or missing) and row count per feed and business date."""
    files = manifest.accepted(inbox.files())
    row_counts = (
        inbox.rows[feed.kind]
        .groupBy("file_id")
        .count()
        .withColumn("kind", lit(feed.kind))
        for feed in FEEDS
    )
    deliveries = (
        files.join(reduce(DataFrame.union, row_counts), ["file_id", "kind"], "left")
        .groupBy("kind", "file_dt")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.sum("count").alias("row_count"),
        )
    )
    calendar = (
        files.agg(
            unix_date(F.min("file_dt")).alias("first"),
            unix_date(F.max("file_dt")).alias("last"),
        )
        .select(explode(sequence("first", "last")).alias("day"))
        .select(explode(lit([feed.kind for feed in FEEDS])), date_from_unix_date("day"))
        .toDF("kind", "file_dt")
    )
    delay_days = datediff(day_of("first_delivered_at"), "file_dt")
    status = (
        when(delay_days.isNull(), "missing")
        .when(delay_days > grace_days, "late")
        .otherwise("on_time")
    )
    return (
        calendar.join(deliveries, ["kind", "file_dt"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def compute_arrival_lags(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by day and load lag in days, with the cumulative share of the day's rows loaded."""
    lags = (
        transactions.filter(col("trans_date").isNotNull())
        .groupBy(
            day_of().alias("trans_day"),
            datediff(day_of("load_dt"), day_of()).alias("lag_days"),
        )
        .agg(F.count("*").alias("trans_count"), total_amount().alias("amt_total"))
    )
    day_window = Window.partitionBy("trans_day")
    count = F.sum("trans_count")
    return lags.withColumn(
        "loaded_share",
        count.over(day_window.orderBy("lag_days")) / count.over(day_window),
    )


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total, null-key and duplicate-key rows in each table, using its key in `schemas.PRIMARY_KEYS`."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        aggregations = (
            coalesce(F.sum(when(col("problem") == problem, col("row_count"))), lit(0))
            for problem in ("null_key", "duplicate")
        )
        violation_counts = quality.find_primary_key_violations(
            df, PRIMARY_KEYS[name]
        ).agg(*aggregations)
        return violation_counts.select(lit(name), df.agg(F.count("*")).scalar(), "*")

    audits = reduce(DataFrame.union, starmap(audit_table, tables.items()))
    return audits.toDF("table_name", "row_count", "null_key_rows", "duplicate_rows")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for each column of the given stored tables.

    A task holds every distinct value that it reads, so text and non-text columns are counted in separate tasks,
    with grouping keys narrower than the table. Each column is read once.
    """
    column_metadata, value_counts = [], []
    for name, df in tables.items():
        text_fields, other_fields = {}, {}
        for field in df.schema:
            (text_fields if field.dataType == TEXT else other_fields)[
                len(column_metadata)
            ] = field
            column_metadata.append((len(column_metadata), name, field.name))
        value_counts += [
            _value_counts(df, fields)
            for fields in (text_fields, other_fields)
            if fields
        ]
    totals = (
        reduce(DataFrame.union, value_counts)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_null"), col("count"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )
    columns = create_small_df(
        totals.sparkSession,
        column_metadata,
        schema(column_no=LONG, table_name=TEXT, column_name=TEXT),
    )
    return columns.join(totals, "column_no", "left").drop("column_no").fillna(0)


def _value_counts(df: DataFrame, fields: Mapping[int, StructField]) -> DataFrame:
    """Return `column_no`, `is_null` and `count` for each distinct value of each numbered field."""
    # Fields of the same type share a value column, which avoids casts and preserves each type's comparison semantics.
    value_columns = {
        field.dataType: f"value_{column_no}" for column_no, field in fields.items()
    }
    stack_args = []
    for column_no, field in fields.items():
        stack_args += [
            lit(column_no),
            *(
                col(field.name) if dtype == field.dataType else lit(None)
                for dtype in value_columns
            ),
        ]
    unpivoted = df.select(stack(lit(len(fields)), *stack_args)).toDF(
        "column_no", *value_columns.values()
    )
    is_null = reduce(and_, map(isnull, value_columns.values())).alias("is_null")
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .select("column_no", is_null, "count")
    )


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Count quarantined records per file and reason. A record with several reasons counts under each."""
    reasons = quarantine.withColumn("reason", explode(split("reason", ",")))
    return reasons.groupBy("file_id", "file_name", "reason").agg(
        F.count("*").alias("record_count")
    )


def compute_drift(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Measure each file's distribution drift from the stored transactions by type, result, hour and amount magnitude.

    `distance` is the total variation distance: the share of the file's rows that would have to change for the
    distributions to match. `top_value` is the most overrepresented value. This catches files that pass validation
    but are wrong, such as amounts in kopecks or shifted timestamps.
    """
    features = {
        "oper_type": col("oper_type"),
        "oper_result": col("oper_result"),
        "hour": hour("trans_date"),
        "amount_digits": length(floor(F.abs("amt"))),
    }
    feature_structs = (
        struct(
            lit(name).alias("aspect"),
            coalesce(value.cast("string"), lit("")).alias("value"),
        )
        for name, value in features.items()
    )
    exploded_features = inline(array(*feature_structs))

    def compute_distribution(df: DataFrame, *group_keys: str) -> DataFrame:
        counts = (
            df.select(*group_keys, exploded_features)
            .groupBy(*group_keys, "aspect", "value")
            .count()
        )
        totals = counts.groupBy(*group_keys, "aspect").agg(
            F.sum("count").alias("trans_count")
        )
        return counts.join(totals, [*group_keys, "aspect"]).withColumn(
            "share", col("count") / col("trans_count")
        )

    baseline = compute_distribution(stored).select(
        "aspect", "value", col("share").alias("usual_share")
    )
    excess_share = greatest(col("share") - coalesce("usual_share", lit(0.0)), lit(0.0))
    return (
        compute_distribution(staged, "file_id")
        .join(baseline, ["aspect", "value"], "left")
        .groupBy("file_id", "aspect", "trans_count")
        .agg(
            F.sum(excess_share).alias("distance"),
            F.max(struct(excess_share, "value"))["value"].alias("top_value"),
        )
    )
