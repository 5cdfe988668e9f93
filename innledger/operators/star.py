"""Common joins: bookings to rooms to hotels, and facts to dimensions."""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from innledger.functions.dates import DateRange, date_key, date_literal
from innledger.operators.joins import lookup
from innledger.schema.spec import TableSpec
from innledger.sources.sizing import broadcast_lookup
from innledger.sources.tables import Layer, Tables


def with_room(
    bookings: DataFrame, rooms: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join room columns onto bookings. By default, drop bookings with no matching room."""
    return lookup(
        bookings, rooms.select("room_id", *columns), "room_id", "booking_code", how
    )


def with_hotel(
    rooms: DataFrame, hotels: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join hotel columns onto rooms. By default, drop rooms with no matching hotel."""
    return lookup(
        rooms, hotels.select("hotel_code", *columns), "hotel_code", "room_id", how
    )


def filter_booking_facts_by_status(warehouse: Tables, status: Column) -> DataFrame:
    """Return the booking facts whose status dimension row satisfies the ``status`` predicate."""
    matching_statuses = broadcast_lookup(warehouse["dim_booking_status"].where(status))
    return warehouse["fact_bookings"].join(matching_statuses, "status_key", "left_semi")


def filter_facts_to_period(warehouse: Tables, period: DateRange) -> Tables:
    """Return the warehouse with facts filtered to a period by check-in date or payment date.

    Fact files are sorted by those dates, so reports can skip most data outside the period.
    """
    bounds = [date_key(date_literal(day)) for day in (period.first, period.last)]
    date_key_cols = {
        "fact_bookings": "check_in_date_key",
        "fact_payments": "payment_date_key",
    }
    facts = {
        name: warehouse[name].where(col(column).between(*bounds))
        for name, column in date_key_cols.items()
    }
    return ChainMap(facts, warehouse)


def join_date_dimension(
    facts: DataFrame, warehouse: Tables, date_key_col: str
) -> DataFrame:
    """Join the date dimension on one of the fact table's date keys."""
    dim_date = warehouse["dim_date"].withColumnRenamed("date_key", date_key_col)
    return facts.join(broadcast_lookup(dim_date), date_key_col)


def read_with_dimension_columns(
    warehouse: Layer, spec: TableSpec, *columns: str
) -> DataFrame:
    """Read a warehouse table with its lineage and the given columns from its dimensions."""
    return with_dimension_columns(
        warehouse.tables[spec.name].read(lineage=True), warehouse, spec, *columns
    )


def with_dimension_columns(
    df: DataFrame, warehouse: Tables, spec: TableSpec, *columns: str
) -> DataFrame:
    """Join the given dimension columns onto ``df`` using the foreign keys in ``spec``."""
    enriched = df
    for fk in spec.foreign_keys:
        dimension_cols = [column for column in columns if column in fk.parent.columns]
        if dimension_cols:
            dimension = warehouse[fk.parent.name].select(fk.column, *dimension_cols)
            enriched = lookup(
                enriched, dimension, fk.column, spec.primary_key, profile=df
            )
    return enriched
