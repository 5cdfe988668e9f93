"""Payment analytics: outstanding balances, payment method growth and duplicate charges."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, month, when, year

from innledger.functions.dates import before_day, date_literal, month_start
from innledger.functions.money import (
    TOTAL_TYPE,
    net_amount,
    coalesce_zero,
    percent,
    total,
)
from innledger.functions.stays import is_live
from innledger.operators.ordered import with_previous
from innledger.operators.star import with_room
from innledger.schema.spec import MONEY


def booking_balances(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each booking with its payments and refunds, and include unmatched payments.

    The amount due is zero for cancellations and no-shows.
    """
    is_refund = col("is_refund")
    payment_totals = payments.groupBy("booking_code").agg(
        total("amount", where=~is_refund).alias("paid"),
        total("amount", where=is_refund).alias("refunded"),
        F.max("payment_date").alias("last_payment_at"),
    )
    balance_state = """CASE WHEN status_code IS NULL THEN 'no_booking' WHEN balance > 0 THEN 'owed'
        WHEN balance < 0 THEN 'overpaid' ELSE 'settled' END AS balance_state"""
    amounts = {
        "amount_due": when(is_live(), col("total_price")).otherwise(0).cast(MONEY),
        "paid": coalesce_zero("paid"),
        "refunded": coalesce_zero("refunded"),
    }
    return (
        bookings.join(payment_totals, "booking_code", "full")
        .withColumns(amounts)
        .withColumn("balance", expr("amount_due - paid + refunded").cast(TOTAL_TYPE))
        .selectExpr(
            "booking_code",
            "status_code",
            *amounts,
            "balance",
            "last_payment_at",
            balance_state,
        )
    )


def receivables_aging(
    bookings: DataFrame, payments: DataFrame, rooms: DataFrame, as_of: date
) -> DataFrame:
    """Sum outstanding balances per hotel and aging bucket.

    Only check-outs and payments before ``as_of`` are included.
    """
    net_payments = (
        payments.where(before_day("payment_date", as_of))
        .groupBy("booking_code")
        .agg(total(net_amount()).alias("received"))
    )
    age = datediff(date_literal(as_of), "check_out_date")
    aging_bucket = (
        when(age <= 30, "1-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
    )
    is_checked_out = col("check_out_date") < date_literal(as_of)
    return (
        with_room(bookings.where(is_live() & is_checked_out), rooms, "hotel_code")
        .join(net_payments, "booking_code", "left")
        .withColumn("owed", col("total_price") - coalesce_zero("received"))
        .where("owed > 0")
        .groupBy("hotel_code", aging_bucket.otherwise("91+").alias("days_overdue"))
        .agg(count("*").alias("bookings"), total("owed").alias("owed"))
    )


def payment_method_growth(payments: DataFrame) -> DataFrame:
    """Compute monthly net revenue, revenue share and year-over-year growth per payment method."""
    month_window = Window.partitionBy("month_start")
    prior_year_window = (
        Window.partitionBy("payment_method", month("month_start"))
        .orderBy(year("month_start"))
        .rangeBetween(-1, -1)
    )
    prior_revenue = col("prior_year_revenue")
    yoy_growth = percent(
        col("net_revenue") - prior_revenue, prior_revenue, 1, precision=22
    )
    return (
        payments.groupBy(
            "payment_method", month_start("payment_date").alias("month_start")
        )
        .agg(total(net_amount()).alias("net_revenue"))
        .withColumn("month_revenue", F.sum("net_revenue").over(month_window))
        .withColumn(
            "share_pct", percent("net_revenue", "month_revenue", 1, precision=22)
        )
        .withColumn("prior_year_revenue", F.max("net_revenue").over(prior_year_window))
        .withColumn("growth_pct", when(prior_revenue > 0, yoy_growth))
        .drop("month_revenue")
    )


def duplicate_charges(payments: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find charges repeated within ``within_seconds`` for the same booking, method and amount."""
    duplicate_keys = ["booking_code", "payment_method", "amount"]
    sort_keys = ["payment_date", "payment_code"]
    charges = payments.where("NOT is_refund").select(*duplicate_keys, *sort_keys)
    return (
        with_previous(charges, duplicate_keys, sort_keys)
        .withColumn("gap", expr("payment_date - previous.payment_date"))
        .where(f"gap <= INTERVAL {within_seconds} SECONDS")
        .selectExpr(
            "payment_code",
            "booking_code",
            "amount",
            "previous.payment_code AS previous_payment_code",
            "bigint(gap) AS gap_seconds",
        )
    )
