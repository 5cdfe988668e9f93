import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from innledger.functions import csv, dates, money, stays, text
from innledger.functions.dates import DateRange
from innledger.functions.loyalty import loyalty_tier
from innledger.schema.spec import Field


def evaluate(spark, expression, **columns):
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def round_exact(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(-unscaled if value < 0 else unscaled).scaleb(-places)


def cents_to_decimals(values):
    return pa.array([Decimal(value) / 100 for value in values], pa.decimal128(12, 2))


@pytest.mark.parametrize("places", [1, 2, 6])
def test_ratio_avoids_double_rounding(spark, places):
    randint = random.Random(places).randint
    pairs = [(randint(-(10**12) + 1, 10**12 - 1), randint(1, 40)) for _ in range(300)]
    pairs += [
        (201, 2),
        (-201, 2),
        (201, -2),
        (10_000, 20_001),
        (10**11, 2 * 10**11 + 1),
    ]
    amounts, counts = zip(*pairs)
    actual = evaluate(
        spark, money.ratio("a", "n", places), a=cents_to_decimals(amounts), n=counts
    )
    assert actual == [
        round_exact(Fraction(amount, 100 * count), places) for amount, count in pairs
    ]


def test_percent_is_null_for_zero_denominator_or_null_numerator(spark):
    actual = evaluate(spark, money.percent("a", "b", 1), a=[1, 1, None], b=[16, 0, 3])
    assert actual == [Decimal("6.3"), None, None]


def test_nightly_rate_rounds_half_away_from_zero(spark):
    actual = evaluate(
        spark,
        stays.nightly_rate(),
        total_price=cents_to_decimals([201, -201, 100, 10**12 - 1, 500]),
        check_in_date=[date(2024, 1, 1)] * 5,
        check_out_date=[date(2024, 1, day) for day in (3, 3, 4, 2, 1)],
    )
    assert actual == [*map(Decimal, ["1.01", "-1.01", "0.33", "9999999999.99"]), None]


def test_loyalty_tier_thresholds_are_inclusive(spark):
    actual = evaluate(
        spark, loyalty_tier("p"), p=[-1, 499, 500, 1999, 2000, 4999, 5000]
    )
    assert actual == [
        "Bronze",
        "Bronze",
        "Silver",
        "Silver",
        "Gold",
        "Gold",
        "Platinum",
    ]


def test_loyalty_tier_accepts_custom_tiers(spark):
    tier = loyalty_tier("p", [("Guest", 0), ("Friend", 10)])
    assert evaluate(spark, tier, p=[9, 10]) == ["Guest", "Friend"]


def test_date_key_covers_all_years(spark):
    actual = evaluate(
        spark, dates.date_key("d"), d=[date.min, date(2024, 2, 29), date.max]
    )
    assert actual == [10101, 20240229, 99991231]


def test_date_range():
    march = DateRange(date(2021, 3, 1), date(2021, 3, 31))
    assert march.days == 31
    assert march.whole_years().spanning(DateRange.years(2023, 2024)) == DateRange.years(
        2021, 2024
    )
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(march.last, march.first)


def test_labels_split_words_only_on_underscores_and_spaces(spark):
    actual = evaluate(
        spark, text.readable_label("c"), c=["credit_card", "E-MONEY x", "_a", ""]
    )
    assert actual == ["Credit Card", "E-money X", " A", ""]


def test_split_fields(spark):
    # The records with malformed quoting are synthetic.
    expected = {
        'a,"b,c","d""e"': ["a", "b,c", 'd"e'],
        ',"", ,NULL,\\': [None, "", " ", "NULL", "\\"],
        "a,,": ["a", None, None],
        "": [None],
        '"x\r\ny",""""': ["x\r\ny", '"'],
        'a"b': None,
        '"a"b': None,
        '"a': None,
        ' "a"': None,
        "a\nb": None,
        '"a"\n': None,
    }
    assert evaluate(spark, csv.split_fields("r"), r=list(expected)) == list(
        expected.values()
    )


def test_million_character_field_is_not_truncated(spark):
    field = 'ab",\n' * 200_000
    record = '"' + field.replace('"', '""') + '",'
    assert evaluate(spark, csv.split_fields("r"), r=[record]) == [[field, None]]


@pytest.mark.parametrize(
    ("field", "converted", "refused"),
    [
        (
            Field("t", "string", 2),
            {"😀😀": "😀😀", "": ""},
            {"ab ": "too_long", None: "missing"},
        ),
        (
            Field("t", "smallint"),
            {" +007 ": "7", "-32768": "-32768"},
            {
                "32768": "out_of_range",
                "1.0": "unreadable",
                "": "unreadable",
                "1\n": "unreadable",
            },
        ),
        (
            Field("t", "decimal(12,2)"),
            {"10.005": "10.01", "-0.004": "0.00", "0.004" + "9" * 60: "0.00"},
            {"9999999999.995": "out_of_range", "1e3": "unreadable", ".5": "unreadable"},
        ),
        (Field("t", "boolean"), {" YES": "true", "0": "false"}, {"on": "unreadable"}),
        (
            Field("t", "date"),
            {"2024-02-29": "2024-02-29", "0001-01-01": "0001-01-01"},
            {
                "2023-02-29": "unreadable",
                "2024-3": "unreadable",
                "0000-01-01": "unreadable",
            },
        ),
        (
            Field("t", "timestamp_ntz"),
            {"2024-03-10 02:30:00.5": "2024-03-10 02:30:00.5"},
            {"2024-03-10": "unreadable", "2024-06-30 23:59:60": "unreadable"},
        ),
        (
            Field("t", "time"),
            {" 09:05": "09:05:00", "09:05:07": "09:05:07"},
            {"24:00": "unreadable"},
        ),
    ],
    ids=lambda value: getattr(value, "kind", ""),
)
def test_field_conversion(spark, field, converted, refused):
    outcome_sql = f"coalesce({csv.validation_error_sql('t', field)}, string({csv.conversion_sql('t', field)}))"
    expected = {**converted, **refused}
    assert evaluate(spark, expr(outcome_sql), t=list(expected)) == list(
        expected.values()
    )
