"""A minimal, valid single-hotel dataset and row builders for tests. All data is synthetic."""

from pathlib import Path

from pyspark.sql import SparkSession

from innledger.sources.layers import Extract
from tests.support import write_extract


def hotel(code="H1", name="Quay Inn", city="T1", category="K1"):
    return code, name, city, category, None, None, None, "14:00:00", "12:00:00"


def room(room_id=1, hotel_code="H1", room_type="Y1", price="100.00", active=True):
    return room_id, hotel_code, str(room_id), room_type, None, price, active


def guest(code="G1", points=0, country="C1", email=None, phone=None, birth_date=None):
    email = email or f"{code}@mail.example"
    return (
        code,
        "Ana",
        "Voss",
        email,
        phone,
        birth_date,
        country,
        points,
        "2020-01-01 00:00:00",
    )


def booking(
    code="B1",
    guest_code="G1",
    room_id=1,
    stay=("2024-03-01", "2024-03-03"),
    price="200.00",
    status="COMPLETED",
    booked_at="2024-01-01 10:00:00",
):
    return code, guest_code, room_id, *stay, 1, price, status, booked_at, None


def payment(
    code="P1",
    booking_code="B1",
    amount="200.00",
    method="cash",
    at="2024-01-01 11:00:00",
    refund=False,
):
    return code, booking_code, amount, method, at, refund, None


def records(*lines: tuple[str, str], first_id: int = 1) -> list[tuple]:
    """Build raw CSV records in load order from ``("table" or "table/file", raw text)`` pairs."""
    return [
        (
            record_id,
            f"{file}.csv",
            file.split("/")[0],
            2,
            raw_text,
            "2025-07-01 00:00:00",
        )
        for record_id, (file, raw_text) in enumerate(lines, start=first_id)
    ]


def inn(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> Extract:
    """Write an extract with one hotel, room and guest. ``tables`` overrides or adds tables."""
    default_tables = {
        "countries": [("C1", "Vesland")],
        "cities": [("T1", "Port Ansa", "C1")],
        "hotel_categories": [("K1", "Plain", None)],
        "hotels": [hotel()],
        "room_types": [("Y1", "Pair", 2, None)],
        "rooms": [room()],
        "booking_statuses": [
            ("CONFIRMED", "Held", False),
            ("COMPLETED", "Over", True),
            ("CANCELLED", "Off", True),
        ],
        "guests": [guest()],
    }
    return Extract(spark, write_extract(output_dir, **{**default_tables, **tables}))
