import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import columns, dates, money, text


def apply_to_values(spark, data_type: str, values: list, column_fn) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


def test_calendar_attributes_match_strftime_over_full_calendar_cycle(spark):
    days = [date(1999, 12, 20) + timedelta(days=offset) for offset in range(29 * 366)]

    def build_attributes(day):
        key = dates.date_key(day)
        names = dates.day_name(day), dates.month_name(F.month(day))
        return F.struct(
            key, dates.date_from_key(key), dates.sunday_week_of_year(day), *names
        )

    expected = [
        (int(f"{day:%Y%m%d}"), day, int(f"{day:%U}"), f"{day:%A}", f"{day:%B}")
        for day in days
    ]
    assert [
        tuple(row) for row in apply_to_values(spark, "date", days, build_attributes)
    ] == expected


def test_date_parsing_ignores_utc_offset(spark):
    date_strings = [
        "2020-01-31",
        "20200131",
        "2020-01-31T23:30-05:00",
        "2020-01-31 00:10:59.123456789+14:00",
        "2020-01-31T12:00:00Z",
        '{"$date": "2020-01-31T23:59:59Z"}',
        '{"$date":"20200131"}',
    ]
    assert set(
        apply_to_values(spark, "string", date_strings, dates.read_date_text)
    ) == {date(2020, 1, 31)}


def test_invalid_date_strings_parse_to_null(spark):
    date_strings = [
        None,
        "",
        " 2020-01-31",
        "2020-01-31 ",
        "2020-01-31\n",
        "2020-1-5",
        "2020-02",
        "2020-02-30",
        "20201301",
    ]
    date_strings += [
        "0000-01-01",
        "2020-01-31T24:00",
        "2020-01-31T10",
        "20200131T10:00",
        "2020-01-31Z",
        "٢٠٢٠٠١٣١",
    ]
    date_strings += ['{"$date": 1580428800000}', '{"date": "2020-01-31"}']
    assert set(
        apply_to_values(spark, "string", date_strings, dates.read_date_text)
    ) == {None}


def test_seconds_between_truncates_toward_zero_and_ignores_dst(spark):
    start = F.lit("2024-03-10 01:00:00.5").cast("timestamp_ntz")
    ends = ["2024-03-10 04:00:00.5", "2024-03-10 01:00:02.4", "2024-03-10 00:59:58.6"]
    seconds = apply_to_values(
        spark,
        "string",
        ends,
        lambda end: dates.seconds_between(start, F.col(end).cast("timestamp_ntz")),
    )
    assert seconds == [3 * 3600, 1, -1]


def test_utf8_decoding_matches_python_errors_ignore(spark):
    # Synthetic corrupted text: valid UTF-8 sequences mixed with boundary values of the UTF-8 byte ranges.
    fragments = [character.encode() for character in "a\0\né€�😀"]
    fragments += [
        bytes([byte])
        for byte in b"\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    ]
    rng = random.Random(0)
    values = [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    values.append(b"".join(values) * 20)
    assert apply_to_values(spark, "binary", values, text.valid_text) == [
        value.decode(errors="ignore") for value in values
    ]


def test_normalization_only_lowercases_and_trims_trailing_spaces(spark):
    assert apply_to_values(
        spark, "string", ["ÉA  ", " a", "a\t", None], text.folded
    ) == ["éa", " a", "a\t", None]


def test_names_split_on_first_ascii_space(spark):
    names = [None, "Ana", "Ana de Sá", " Ana", "Ana  Sá", "Ana Sá"]
    parts = apply_to_values(
        spark, "string", names, lambda name: F.array(*text.split_name(name))
    )
    assert parts == [
        ["", None],
        ["Ana", None],
        ["Ana", "de Sá"],
        ["", "Ana"],
        ["Ana", " Sá"],
        ["Ana Sá", None],
    ]


def test_email_regex_runs_in_linear_time(spark):
    addresses = ["@" * 1_000_000, "@" * 1_000_000 + ".", "a.b@c", "@."]
    assert (
        apply_to_values(
            spark,
            "string",
            addresses,
            lambda email: F.col(email).rlike(text.EMAIL_PATTERN),
        )
        == [False, True] * 2
    )


def test_half_cents_round_away_from_zero(spark):
    amounts = [
        Decimal("0.005"),
        Decimal("-0.005"),
        Decimal("0.004999"),
        Decimal("2.345"),
        None,
    ]
    rounded = apply_to_values(spark, "decimal(38,6)", amounts, money.cents)
    assert list(map(str, rounded)) == ["0.01", "-0.01", "0.00", "2.35", "0.00"]


@pytest.mark.parametrize(
    ("discount", "revenue", "given"),
    [
        (money.Discount.FRACTION, 22.5, 7.5),
        (money.Discount.AMOUNT, 29.75, 0.25),
        (money.Discount.IGNORED, 30, 0.25),
    ],
)
def test_line_revenue_and_discount_for_each_discount_mode(
    spark, discount, revenue, given
):
    line_df = spark.sql("SELECT 10.00 AS unit_price, 3 AS quantity, 0.25 AS discount")
    assert line_df.select(
        money.line_revenue(discount), money.line_discount(discount)
    ).first() == (revenue, given)


def test_null_conditions_are_treated_as_false(spark):
    df = spark.sql("SELECT true AS yes, false AS no, boolean(NULL) AS maybe")
    labels = columns.matching_labels({"it's yes": "yes", "no": "no", "maybe": "maybe"})
    actual = df.select(
        columns.any_of(["no", "maybe"]), columns.any_of(["maybe", "yes"]), labels
    ).first()
    assert actual == (False, True, ["it's yes"])
