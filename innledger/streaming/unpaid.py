"""Flag live bookings that were not paid in full within a day.

A payment may arrive any time before or after its booking, so results are never final, and a
watermarked join would drop late payments. Instead, both streams are appended to a ledger and each
micro-batch re-evaluates the affected bookings, so a late-arriving payment can clear the flag. The
ledger's files are sorted by booking code so that a micro-batch can skip unrelated data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from innledger.functions.money import TOTAL_TYPE, coalesce_zero, total
from innledger.functions.stays import is_live
from innledger.operators.joins import lookup, probing
from innledger.schema.spec import MONEY, Field, TableSpec, text
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Table
from innledger.streaming.results import BATCH_ID, UpsertTable, append_idempotent

LEDGER = TableSpec(
    "payment_ledger",
    (
        text("booking_code"),
        text("payment_code", required=False),
        Field("made_at", "timestamp_ntz"),
        Field("amount", MONEY),
        BATCH_ID,
    ),
    key_width=2,
    sorted_by=("booking_code",),
)
"""Charges and payments per booking. The entry with a null payment code holds the amount due."""

UNPAID_BOOKINGS = TableSpec(
    "unpaid_bookings",
    (
        text("booking_code"),
        Field("booked_at", "timestamp_ntz"),
        Field("total_price", MONEY),
        Field("payments", "bigint"),
        Field("paid", TOTAL_TYPE),
        Field("shortfall", TOTAL_TYPE),
    ),
)


def flag_unpaid_bookings(
    bookings: DataFrame,
    payments: DataFrame,
    ledger: Table,
    unpaid_table: UpsertTable,
    hours: int = 24,
) -> DataStreamWriter:
    """Maintain ``unpaid_table`` with the live bookings not paid in full within ``hours``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries = append_idempotent(ledger, batch_df, batch_id)
        is_paid = col("shortfall") <= 0
        never_flagged = is_paid & (col("batch_id") == batch_id)
        with Scratch(ledger.spark, "standings") as scratch:
            entries = scratch.save(probing(ledger.read(), new_entries, "booking_code"))
            balances = _compute_payment_balances(entries, new_entries, hours)
            unpaid_table.upsert(balances.where(~never_flagged), delete_if=is_paid)

    charge_entries = bookings.where(is_live()).selectExpr(
        "booking_code", "NULL", "booked_at", "total_price"
    )
    payment_entries = payments.where("NOT is_refund").selectExpr(
        "booking_code", "payment_code", "payment_date AS made_at", "amount"
    )
    return payment_entries.union(charge_entries).writeStream.foreachBatch(process_batch)


def _compute_payment_balances(
    entries: DataFrame, new_entries: DataFrame, hours: int
) -> DataFrame:
    """Compute the balance of each booking with a new entry, using all its on-time payments.

    ``batch_id`` in the result is the micro-batch in which the booking itself arrived.
    """
    affected_keys = new_entries.select("booking_code").distinct()
    charges = (
        entries.where("payment_code IS NULL")
        .join(affected_keys, "booking_code", "left_semi")
        .selectExpr(
            "booking_code", "made_at AS booked_at", "amount AS total_price", "batch_id"
        )
    )
    deadline = f"booked_at + INTERVAL {hours} HOURS"
    is_on_time = expr(
        f"payment_code IS NOT NULL AND made_at BETWEEN booked_at AND {deadline}"
    )
    return (
        lookup(
            entries.drop("batch_id"), charges, "booking_code", "payment_code", "inner"
        )
        .groupBy(*charges.columns)
        .agg(
            count_if(is_on_time).alias("payments"),
            coalesce_zero(total("amount", is_on_time)).alias("paid"),
        )
        .withColumn("shortfall", expr("total_price - paid").cast(TOTAL_TYPE))
    )
