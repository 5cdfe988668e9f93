"""Streaming aggregations per guest and per hotel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from innledger.functions.loyalty import loyalty_tier
from innledger.functions.money import TOTAL_TYPE, coalesce_zero, total
from innledger.functions.stays import CANCELLED, has_status, is_live, nights
from innledger.operators.star import with_room
from innledger.schema.spec import Field, TableSpec, text
from innledger.streaming.results import UpsertTable, RunningTotalsTable

GUEST_TIERS = TableSpec(
    "guest_tiers",
    (
        text("guest_code"),
        Field("loyalty_points", "int"),
        text("loyalty_tier"),
        text("best_tier"),
        Field("last_changed_at", "timestamp_ntz"),
        Field("updates", "bigint"),
    ),
)

DAILY_HOTEL_REVENUE = TableSpec(
    "daily_hotel_revenue",
    (
        text("hotel_code"),
        Field("booking_day", "date"),
        Field("total_bookings", "bigint"),
        Field("cancelled", "bigint"),
        Field("gross_revenue", TOTAL_TYPE),
        Field("nights_sold", "bigint"),
    ),
    key_width=2,
)


def track_guest_tiers(
    guest_updates: DataFrame, tiers_table: UpsertTable
) -> DataStreamWriter:
    """Upsert each micro-batch's changed guests into ``tiers_table``. Spark manages the state."""
    writer = guest_tiers(guest_updates).writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: tiers_table.upsert(batch_df))


def track_daily_revenue(
    bookings: DataFrame, rooms: DataFrame, totals_table: RunningTotalsTable
) -> DataStreamWriter:
    """Add each micro-batch to the totals by booking date, no matter how late the data arrives.

    All measures are additive, so no state is needed beyond the table itself.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.add(daily_hotel_revenue(batch_df, rooms), batch_id)

    return bookings.drop("guest_code", "notes").writeStream.foreachBatch(process_batch)


def guest_tiers(guest_updates: DataFrame) -> DataFrame:
    """Compute ``GUEST_TIERS``: each guest's latest points and tier, and their highest tier.

    Updates are deduplicated by ``update_id``, and a late update never overwrites a newer one.
    """
    return (
        guest_updates.select("update_id", "guest_code", "loyalty_points", "changed_at")
        .dropDuplicates(["update_id"])
        .groupBy("guest_code")
        .agg(
            F.max(struct("changed_at", "update_id", "loyalty_points")).alias("latest"),
            F.max("loyalty_points").alias("best_points"),
            count("*").alias("updates"),
        )
        .select(
            "guest_code",
            "latest.loyalty_points",
            loyalty_tier("latest.loyalty_points").alias("loyalty_tier"),
            loyalty_tier("best_points").alias("best_tier"),
            col("latest.changed_at").alias("last_changed_at"),
            "updates",
        )
    )


def daily_hotel_revenue(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute ``DAILY_HOTEL_REVENUE``. Revenue and nights sold include only live bookings."""
    return (
        with_room(bookings, rooms, "hotel_code")
        .groupBy("hotel_code", to_date("booked_at").alias("booking_day"))
        .agg(
            count("*").alias("total_bookings"),
            count_if(has_status(CANCELLED)).alias("cancelled"),
            coalesce_zero(total("total_price", where=is_live())).alias("gross_revenue"),
            F.sum(when(is_live(), nights()).otherwise(0)).alias("nights_sold"),
        )
    )
