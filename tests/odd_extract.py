"""Generate a small extract covering the dirty data and edge cases the tables allow.

All names, emails, phone numbers and corrupted records are synthetic. Only two invariants hold:
the first column of a stored table is unique, and required columns are never null.
Values are sampled from short lists so that ties, duplicates and overlaps are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from innledger.schema.operational import OPERATIONAL_TABLES, PAYMENT_METHODS
from tests.support import write_extract

# U+FF21 sorts before U+1F600 by code point, but after it in UTF-16.
EDGE_CASE_CODES = ["", " ", "a", "A", "A ", "Ａ", "\U0001f600", "NULL", 'q"', "x,y"]
NOTES = [
    None,
    None,
    "",
    " pad ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    "NULL",
]
STATUSES = ["COMPLETED"] * 7 + [
    "CANCELLED",
    "CANCELLED",
    "NO_SHOW",
    "CHECKED_IN",
    "PENDING",
]
POINTS = [0, 499, 500, 1999, 2000, 4999, 5000, 2_147_483_647]
PRICES = ["0.00", "0.01", "2.01", "99.99", "100.00", "100.00", "333.33", "1250.50"]
TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 3, 31, 23, 59, 59, 999_999),
    datetime(2023, 12, 3),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 1, 55),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 2),
    datetime(2024, 12, 31, 23, 55),
    datetime(2025, 1, 1),
    datetime(2025, 3, 10, 8, 0, 0, 500_000),
]
DELAYS = [0, 0, 0.5, 300, 600, 600.000001, 3_900, 86_400, 86_400.000001, 900_000]
RAW_VALUES_BY_TYPE = {
    "string": [
        "",
        " ",
        "NULL",
        "x" * 300,
        "\U0001f600\U0001f600",
        "ée",
        "a\nb",
        '"' * 9_000,
    ],
    "smallint": [
        "0",
        "-1",
        "+2",
        " 3 ",
        "007",
        "6",
        "32767",
        "32768",
        "1.0",
        "1e1",
        "٣",
        "\t1",
    ],
    "int": ["-1", "-0", "2147483648", "-2147483648", "", "1 000", "1\n"],
    "bigint": ["+1", "02", " 3", "9223372036854775808", "9" * 50, "0x1", "1L"],
    "decimal": [
        "0.004",
        "0.005",
        "-0.004",
        "10.005",
        "99999999.995",
        "9999999999.995",
        ".5",
        "5.",
    ],
    "boolean": ["T", "yes", " N ", "0", "FALSE", "on", "2", "", "tru"],
    "date": [
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "2024-1-5",
        " 2024-06-01 ",
        "2024-06-01T",
    ],
    "timestamp_ntz": [
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-06-30 23:59:60",
        "2024-01-01T10:00:00",
        "2024-03-10 02:30:00.1",
        "2024-01-01 10:00:00.1234567",
        "2024-04-31 10:00:00",
    ],
    "time": ["14:00", " 09:30:15 ", "24:00", "9:00", "12:60", "12:00:00.5", ""],
}


class _RowGenerator:
    """Generate random rows. ``n`` sets the primary key; a few foreign keys have no parent row."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.06 else default

    def code(self, prefix: str, n: int) -> str:
        return (
            EDGE_CASE_CODES[n - 10]
            if 10 <= n < 10 + len(EDGE_CASE_CODES)
            else f"{prefix}{n}"
        )

    def parent(self, prefix: str, n_rows: int) -> str:
        """Return a skewed foreign key: about a third of child rows share one hot key."""
        is_hot = self.random.random() < 1 / 3
        return self.code(
            prefix, 0 if is_hot else self.random.randrange(n_rows + n_rows // 12 + 1)
        )

    def instant(self) -> datetime:
        return self.pick(TIMESTAMPS) + timedelta(seconds=self.pick(DELAYS))

    def countries(self, n):
        return self.code("C", n), f"Land {n - (n % 5 == 4)}"

    def cities(self, n):
        return self.code("T", n), f"Town {n if n < 6 else n % 3}", self.parent("C", 6)

    def hotel_categories(self, n):
        return (
            self.code("K", n),
            f"Class {n - (n % 5 == 4)}",
            [3, None, 1, 5, 4, 9][n % 6],
        )

    def hotels(self, n):
        name = self.pick(
            ["Inn", "Inn", "inn", 'The "Grand", Annex', "Ａ", "\U0001f600"]
        )
        foreign_keys = self.parent("T", 10), self.parent("K", 6)
        times = self.rarely("14:00:00", "25:00:00"), "12:00:00"
        return (
            self.code("H", n),
            name,
            *foreign_keys,
            self.pick(NOTES),
            None,
            "desk@inn.example",
            *times,
        )

    def room_types(self, n):
        return (
            self.code("Y", n),
            f"Type {n - (n % 5 == 4)}",
            [2, 1, 4, 2, 3, 0][n % 6],
            None,
        )

    def rooms(self, n):
        price = Decimal(self.rarely(self.pick(PRICES[2:]), "0.00"))
        number = f"0{self.random.randrange(60)}"
        floor = self.pick([None, -1, 3])
        hotel = self.parent("H", 14)
        room_type = self.parent("Y", 6)
        return (
            self.room_id(n),
            hotel,
            number,
            room_type,
            floor,
            price,
            self.random.random() < 0.85,
        )

    def room_id(self, n: int) -> int:
        return {1: -5, 2: 2**40}.get(n, n)

    def booking_statuses(self, n):
        codes = [
            "COMPLETED",
            "CANCELLED",
            "NO_SHOW",
            "CHECKED_IN",
            "PENDING",
            "completed",
            "HELD",
        ]
        return codes[n] if n < len(codes) else f"S{n}", f"Status {min(n, 7)}", n < 3

    def guests(self, n):
        email_id = self.random.randrange(400)
        email = self.pick([f"g{email_id}@mail.example", f" G{email_id}@Mail.example "])
        phone = self.pick(
            [None, "n/a", "+9 000 0000", f"+9-{n % 7}", f"(9) {n % 7}", f"9{n}1"]
        )
        birth_date = self.pick(
            [None, date(1980, 5, 1), date(1990, 2, 3), date(1582, 10, 10)]
        )
        return (
            self.code("G", n),
            self.rarely(self.pick(["Ana", " Bo "]), "L" * 81),
            self.pick(["Voss", "O'Neil, Jr."]),
            self.rarely(email, "", " ", "É@mail.example", "é@mail.example"),
            phone,
            birth_date,
            self.pick([None, self.parent("C", 6), "C0"]),
            self.rarely(self.pick(POINTS), -1),
            self.pick(TIMESTAMPS),
        )

    def bookings(self, n):
        base_date = self.pick(
            [date(2023, 12, 28), date(2024, 5, 27), date(2024, 12, 27)]
        )
        arrival = self.rarely(
            base_date, date(2022, 12, 20), date(2027, 12, 25), date(2025, 3, 1)
        )
        arrival += timedelta(days=self.random.randrange(14))
        nights = self.rarely(self.random.randrange(1, 6), 0, -2, 40, 400, 40_000)
        room_index = 0 if self.random.random() < 1 / 3 else self.random.randrange(53)
        return (
            self.code("B", n),
            self.parent("G", 120),
            self.room_id(room_index),
            arrival,
            arrival + timedelta(days=nights),
            self.rarely(self.random.randrange(1, 5), 0, 32_767),
            Decimal(self.rarely(self.pick(PRICES), "-2.01", "9999999999.99")),
            self.rarely(self.pick(STATUSES), "completed", "CANCELLED ", "HELD"),
            self.rarely(self.pick(TIMESTAMPS), datetime(2022, 12, 31, 23, 59, 59)),
            self.pick(NOTES),
        )

    def payments(self, n):
        return (
            self.code("P", n),
            self.parent("B", 600),
            Decimal(self.rarely(self.pick(PRICES[1:]), "0.00", "-5.00")),
            self.rarely(
                self.pick(PAYMENT_METHODS[:3]), "CREDIT_CARD", " gift__card-x", ""
            ),
            self.rarely(self.instant(), datetime(2000, 1, 1), datetime(2028, 1, 1)),
            self.random.random() < 0.2,
            self.pick(NOTES),
        )

    def guest_updates(self) -> list[tuple]:
        updates = []
        for update_id in self.random.sample(range(-50, 400), 250):
            guest = self.parent("G", 125), *self.guests(update_id)[1:]
            updates.append((update_id, *guest, self.instant(), self.instant()))
        return updates + self.random.sample(updates, 30)

    def record(self, spec, row, tidy: bool) -> str:
        fields = [None if value is None else str(value) for value in row]
        if not tidy and self.random.random() < 0.7:
            index = self.random.randrange(len(fields))
            fields[index] = self.pick(
                [None, *RAW_VALUES_BY_TYPE[spec.fields[index].kind.split("(")[0]]]
            )
        tokens = ["" if field is None else self.token(field) for field in fields]
        line = ",".join(tokens)
        truncated = ",".join(tokens[: self.random.randrange(len(tokens))])
        malformed = [truncated, line + ",", line + "\n", line + '"', f'"a"{line}', ""]
        return line if tidy or self.random.random() < 0.8 else self.pick(malformed)

    def token(self, field: str) -> str:
        omit_quotes = (
            field and not set(field) & set('",\r\n') and self.random.random() < 0.8
        )
        return field if omit_quotes else '"' + field.replace('"', '""') + '"'

    def csv_records(self, tables: dict[str, list[tuple]]) -> list[tuple]:
        lines = [
            ("stray.csv", table, 2, "1,2") for table in ("minibar", "Bookings", "")
        ]
        for spec in OPERATIONAL_TABLES:
            size = len(tables[spec.name])
            for file_no in range(8 + size // 4):
                file = f"day{file_no}.csv", spec.name
                lines.append((*file, 1, ",".join(spec.columns)))
                for line_no in range(2, self.random.randrange(3, 7)):
                    n = self.random.randrange(
                        size - size // 10 - 2, size + size // 3 + 4
                    )
                    is_duplicate = n < size and self.random.random() < 0.3
                    row = (
                        tables[spec.name][n]
                        if is_duplicate
                        else getattr(self, spec.name)(n)
                    )
                    lines.append(
                        (*file, line_no, self.record(spec, row, tidy=file_no % 2 == 0))
                    )
        self.random.shuffle(lines)
        return [
            (3 * i - 20, *line, datetime(2025, 7, 1)) for i, line in enumerate(lines)
        ]


def write_edge_case_extract(folder: Path, seed: int = 7) -> str:
    generator = _RowGenerator(seed)
    sizes = zip(
        OPERATIONAL_TABLES, (6, 10, 6, 14, 6, 50, 6, 120, 600, 700), strict=True
    )
    tables = {
        s.name: [getattr(generator, s.name)(n) for n in range(size)]
        for s, size in sizes
    }
    feeds = {
        "guest_updates": generator.guest_updates(),
        "csv_records": generator.csv_records(tables),
    }
    return write_extract(folder, **tables, **feeds)
