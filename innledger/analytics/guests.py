"""Guest analytics: top spenders, tier transitions, cohort retention and identity resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    first,
    lag,
    regexp_replace,
    row_number,
    translate,
    trim,
    when,
)

from innledger.functions.dates import month_start, months_apart
from innledger.functions.loyalty import loyalty_tier
from innledger.functions.money import percent, ratio, total
from innledger.functions.stays import COMPLETED, has_status
from innledger.functions.text import full_name
from innledger.operators.components import connected_components
from innledger.operators.joins import lookup
from innledger.operators.ordered import as_of_join
from innledger.operators.star import with_room
from innledger.plans.guest_timeline import build_guest_states, build_tier_versions
from innledger.sources.scratch import Scratch

DUMMY_PHONE_SUFFIX = "0000000"


def top_guests_per_hotel(
    bookings: DataFrame, rooms: DataFrame, guests: DataFrame, k: int = 10
) -> DataFrame:
    """Return each hotel's top ``k`` guests by spend on completed stays."""
    completed = bookings.where(has_status(COMPLETED))
    guest_names = guests.select("guest_code", full_name().alias("guest_name"))
    stays = with_room(completed, rooms, "hotel_code")
    rank_window = Window.partitionBy("hotel_code").orderBy(desc("spend"), "guest_code")
    return (
        lookup(
            stays, guest_names, "guest_code", "booking_code", "inner", profile=completed
        )
        .groupBy("hotel_code", *guest_names.columns)
        .agg(
            count("*").alias("stays"),
            total("total_price").alias("spend"),
            F.max("check_in_date").alias("last_stay"),
        )
        # Spark pushes this top-k limit down to each task before the window shuffle.
        .withColumn("spend_rank", row_number().over(rank_window))
        .where(col("spend_rank") <= k)
        .select(
            "hotel_code",
            "spend_rank",
            *guest_names.columns,
            "stays",
            "spend",
            "last_stay",
        )
    )


def tier_membership(guests: DataFrame) -> DataFrame:
    """Count guests and sum their loyalty points per home country and tier."""
    return guests.groupBy("country_code", loyalty_tier().alias("loyalty_tier")).agg(
        count("*").alias("guests"), F.sum("loyalty_points").alias("points")
    )


def tier_transitions(guests: DataFrame, guest_updates: DataFrame) -> DataFrame:
    """Count tier transitions per month, with the average days spent in the previous tier."""
    guest_window = Window.partitionBy("guest_code").orderBy("eff_start_date")
    transitions = build_tier_versions(guests, guest_updates).select(
        "guest_code",
        month_start("eff_start_date").alias("month_start"),
        lag("loyalty_tier").over(guest_window).alias("from_tier"),
        col("loyalty_tier").alias("to_tier"),
        datediff("eff_start_date", lag("eff_start_date").over(guest_window)).alias(
            "days_in_tier"
        ),
    )
    return (
        transitions.where("from_tier IS NOT NULL")
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(
            count("*").alias("moves"),
            count_distinct("guest_code").alias("unique_guests"),
            ratio(F.sum("days_in_tier"), count("*"), 1, precision=10).alias(
                "avg_days_in_tier"
            ),
        )
    )


def revenue_by_tier_at_booking(
    bookings: DataFrame, guests: DataFrame, guest_updates: DataFrame
) -> DataFrame:
    """Aggregate bookings of all statuses by month and the guest's tier as of the booking time."""
    booking_events = bookings.select(
        "booking_code", "guest_code", "booked_at", "total_price"
    )
    guest_states = build_guest_states(guests, guest_updates)
    return (
        as_of_join(
            booking_events,
            guest_states,
            "guest_code",
            "booked_at",
            "booking_code",
            "loyalty_tier",
        )
        .fillna({"loyalty_tier": "Unknown"})
        .groupBy(month_start("booked_at").alias("booking_month"), "loyalty_tier")
        .agg(
            count("*").alias("total_bookings"),
            count_distinct("guest_code").alias("unique_guests"),
            total("total_price").alias("total_revenue"),
        )
    )


def guest_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort (month of first completed stay)."""
    # Both windows run over monthly aggregates, so partition size is bounded even for hot keys.
    guest_window = Window.partitionBy("guest_code")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        bookings.where(has_status(COMPLETED))
        .groupBy("guest_code", month_start("check_in_date").alias("month"))
        .agg(total("total_price").alias("spend"))
        .withColumn("cohort_month", F.min("month").over(guest_window))
        .groupBy(
            "cohort_month", months_apart("month", "cohort_month").alias("months_since")
        )
        .agg(count("*").alias("active_guests"), total("spend").alias("revenue"))
        .withColumn("cohort_size", first("active_guests").over(cohort_window))
        .select(
            "cohort_month", "months_since", "cohort_size", "active_guests", "revenue"
        )
        .withColumn(
            "retention_pct", percent("active_guests", "cohort_size", 1, precision=4)
        )
    )


def guest_identity_clusters(guests: DataFrame) -> DataFrame:
    """Label each account with the smallest guest code and the size of its identity cluster.

    Accounts belong to the same person if they match, directly or transitively, on email (ignoring
    surrounding spaces and ASCII case) or on both date of birth and phone digits.
    """
    scratch = Scratch(guests.sparkSession, "identities")
    match_keys = _identity_match_keys(guests)
    # Link each account to the smallest guest code per match key to avoid generating all pairs.
    representatives = (
        match_keys.groupBy("trait")
        .agg(F.min("guest_code").alias("b"), count("*").alias("holders"))
        .where("holders > 1")
    )
    matches = lookup(match_keys, representatives, "trait", "guest_code", "inner")
    edges = matches.selectExpr("guest_code AS a", "b").where("a != b")

    components = scratch.save(
        connected_components(edges, scratch).toDF("guest_code", "component")
    )
    clusters = components.groupBy("component").agg(
        F.min("guest_code").alias("person_code"), count("*").alias("accounts")
    )
    cluster_members = lookup(components, clusters, "component", "guest_code")
    return guests.join(cluster_members, "guest_code", "left").selectExpr(
        "guest_code",
        "coalesce(person_code, guest_code) AS person_code",
        "coalesce(accounts, 1) AS accounts",
    )


def _identity_match_keys(guests: DataFrame) -> DataFrame:
    """Return a (``guest_code``, ``trait``) row for each of an account's match keys.

    A match key is a normalized email, or non-placeholder phone digits plus date of birth.
    """
    lowercase_email = translate("email", ascii_uppercase, ascii_lowercase)
    # translate() is slow, so apply it only to the few emails that contain uppercase letters.
    email = trim(
        when(col("email").rlike("[A-Z]"), lowercase_email).otherwise(col("email"))
    )
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    email_key = "if(email != '', 'email ' || email, NULL)"
    is_valid_phone = f"digits != '' AND NOT endswith(digits, '{DUMMY_PHONE_SUFFIX}')"
    phone_key = (
        f"if({is_valid_phone}, 'phone ' || digits || ' ' || date_of_birth, NULL)"
    )
    return (
        guests.withColumns({"email": email, "digits": phone_digits})
        .selectExpr("guest_code", f"explode(array({email_key}, {phone_key})) AS trait")
        .where("trait IS NOT NULL")
    )
