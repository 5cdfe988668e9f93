"""Streaming loads that apply the batch load logic to each micro-batch."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from innledger.functions.dates import DateRange
from innledger.operators.records import parse_data_records
from innledger.plans.admission import first_loadable_decides
from innledger.plans.load import insert_ignore, load_records
from innledger.plans.parallel import run_concurrently
from innledger.plans.refresh import DEFAULT_CALENDAR, Refresh
from innledger.schema.operational import BOOKINGS
from innledger.schema.warehouse import (
    BRIDGE_BOOKING_GUESTS,
    DIM_DATE,
    DIM_PAYMENT_METHOD,
    FACT_BOOKINGS,
    FACT_PAYMENTS,
)
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Layer


def load_bookings(csv_records: DataFrame, operational: Layer) -> DataStreamWriter:
    """Append each new valid booking once, and quarantine invalid and orphan records.

    Booking codes are deduplicated against the target table, so the stream is stateless.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_records(
            operational,
            parse_data_records(batch_df),
            first_loadable_decides,
            [BOOKINGS],
        )

    return csv_records.where(
        col("target_table") == BOOKINGS.name
    ).writeStream.foreachBatch(process_batch)


def load_both_layers(
    streams: Mapping[str, DataFrame],
    operational: Layer,
    warehouse: Layer,
    run_date: date | None = None,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataStreamWriter:
    """Idempotently insert the ``bookings`` and ``payments`` streams, then load their fact tables.

    Either stream may be omitted. Rows are written to their operational table first, and facts are
    loaded from there with the same logic as the nightly refresh. As a result, a row that cannot be
    loaded yet, such as a payment that arrives before its booking, is deferred until it can be;
    streaming and batch refreshes can be interleaved; and the warehouse can always be rebuilt.
    Hotel and guest lookups use the dimensions as of the last full refresh.
    """
    target_specs = [DIM_DATE, DIM_PAYMENT_METHOD, FACT_PAYMENTS]
    if BOOKINGS.name in streams:
        target_specs += [BRIDGE_BOOKING_GUESTS, FACT_BOOKINGS]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        def insert_new_rows(name: str) -> None:
            table = operational.tables[name]
            insert_ignore(
                table,
                dfs_by_table[name].select(f"{name}.*"),
                table.spec.columns[1:],
                scratch,
            )

        with Scratch(warehouse.spark, "arrivals") as scratch:
            dfs_by_table = scratch.split(batch_df, col("table_name"), wide=True)
            run_concurrently(warehouse.spark, list(dfs_by_table), insert_new_rows)
        refresh = Refresh(operational, warehouse, run_date or date.today(), calendar)
        refresh.load(target_specs, with_parents=False)

    tagged_streams = (
        stream_df.select(lit(name).alias("table_name"), struct("*").alias(name))
        for name, stream_df in streams.items()
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    return union_df.writeStream.foreachBatch(process_batch)
