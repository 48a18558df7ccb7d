"""Load metadata: a ledger of ingested files and one progress marker per feed."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    datediff,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from fraudloom.functions.banking import null_to_false
from fraudloom.functions.times import day_of, interval_literal, timestamp_literal
from fraudloom.operators.merge import upsert
from fraudloom.operators.ordering import SlicedOrder
from fraudloom.schemas import TIMESTAMP
from fraudloom.sources import manifest
from fraudloom.sources.feeds import FEEDS, Feed
from fraudloom.storage.warehouse import Warehouse

ARCHIVE_SUFFIX = ".backup"


def find_unrecorded_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return classified feed files that are not in the ledger. A redelivered file name counts as a new file."""
    feed_files = files.filter(col("status") != manifest.IGNORED)
    return feed_files.join(warehouse.read("meta_files"), "file_id", "left_anti")


def record_run(warehouse: Warehouse, files: DataFrame, run_dt: datetime) -> None:
    """Record the accepted `files` as loaded by a single run, in load order."""
    entries = manifest.accepted(files).withColumns(
        {"run_dt": timestamp_literal(run_dt), "run_position": col("load_order")}
    )
    _record_entries(warehouse, entries)


def record_daily_runs(warehouse: Warehouse, files: DataFrame) -> None:
    """Record each unrecorded file as loaded by a run at the end of its delivery day.

    This backfills the ledger and markers for any number of days in one pass, for example for files that a legacy
    system loaded. It does not load any data.
    """
    end_of_day = day_of("delivered_at").cast(TIMESTAMP) + interval_literal(
        timedelta(days=1, microseconds=-1)
    )

    def with_run_dt(df: DataFrame) -> DataFrame:
        return manifest.accepted(df).withColumn("run_dt", end_of_day)

    pending = with_run_dt(find_unrecorded_files(files, warehouse))
    if not pending.isEmpty():
        run_order = SlicedOrder.fit(
            files, ["run_dt"], manifest.LOAD_ORDER, prepare=with_run_dt
        )
        _record_entries(warehouse, run_order.with_position(pending, "run_position"))


def read_marker(warehouse: Warehouse, entity: str) -> DataFrame:
    """Return a feed's marker row, or an empty DataFrame if the feed has never been loaded."""
    return warehouse.read("meta_load").filter(col("entity_name") == entity)


def get_last_processed_date(warehouse: Warehouse, entity: str) -> datetime | None:
    """Return the business date of the feed's last loaded file, or None if there is none."""
    row = read_marker(warehouse, entity).first()
    return row.last_processed_dt if row else None


def compute_feed_freshness(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return one row per feed with its marker, `days_behind` as of `now`, and its target table's `stored_rows`."""

    def summarize_feed(feed: Feed) -> DataFrame:
        marker = read_marker(warehouse, feed.kind).agg(
            F.max("last_processed_dt").alias("last_processed_dt")
        )
        return marker.select(
            lit(feed.kind).alias("entity_name"),
            "last_processed_dt",
            datediff(lit(now.date()), day_of("last_processed_dt")).alias("days_behind"),
            warehouse.read(feed.target_table)
            .agg(count("*"))
            .scalar()
            .alias("stored_rows"),
        )

    return reduce(DataFrame.union, map(summarize_feed, FEEDS))


def build_archive_listing(ledger: DataFrame) -> DataFrame:
    """Build an archive listing from the ledger, where each delivery of a file name supersedes the previous one."""
    delivery_window = Window.partitionBy("file_name").orderBy(*manifest.DELIVERY_ORDER)
    return ledger.select(
        "file_id",
        day_of("run_dt").alias("run_day"),
        "run_position",
        concat("file_name", lit(ARCHIVE_SUFFIX)).alias("archive_name"),
        row_number().over(delivery_window).cast("long").alias("delivery_no"),
        lead("file_id").over(delivery_window).isNull().alias("in_archive"),
    )


def build_marker_history(
    ledger: DataFrame, kinds: Sequence[str] = tuple(feed.kind for feed in FEEDS)
) -> DataFrame:
    """Return each feed's marker at the end of every run day, flagging days on which it moved backwards."""
    daily_markers = (
        struct(
            lit(kind).alias("entity_name"),
            _last_business_date(col("kind") == kind).alias("set_to"),
        )
        for kind in kinds
    )
    window = Window.partitionBy("entity_name").orderBy("run_day")
    return (
        ledger.groupBy(day_of("run_dt").alias("run_day"))
        .agg(array(*daily_markers).alias("markers"))
        .select("run_day", inline("markers"))
        .select(
            "run_day",
            "entity_name",
            last("set_to", ignorenulls=True).over(window).alias("last_processed_dt"),
        )
        .withColumn(
            "moved_back",
            null_to_false(
                col("last_processed_dt") < lag("last_processed_dt").over(window)
            ),
        )
    )


def _record_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    # Write the ledger last: until then the files stay pending, and a restart upserts the same markers again.
    markers = warehouse.table("meta_load")
    marker_updates = entries.groupBy(col("kind").alias("entity_name")).agg(
        _last_business_date(lit(True)).alias("last_processed_dt")
    )
    markers.replace(upsert(markers.read(), marker_updates, ["entity_name"]))
    warehouse.table("meta_files").append(entries)


def _last_business_date(condition: Column) -> Column:
    """Aggregate to the date of the last processed matching file, which is not the max date if a file arrives late."""
    return max_by(
        col("file_dt").cast(TIMESTAMP),
        when(condition, struct("run_dt", "run_position")),
    )
