from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import numpy
from pyspark.sql.functions import col, lit

from tillhouse.frames import create_local_df
from tillhouse.functions.money import (
    MONEY_TYPE,
    growth_percent,
    margin_percent,
    ratio,
    round_like_pos,
)
from tillhouse.functions.parsing import (
    parse_exact_decimal,
    read_date,
    read_number,
    read_time,
)
from tillhouse.functions.text import WHITE_SPACE, strip, title_case
from tillhouse.functions.times import (
    truncate_to_hour,
    month_end,
    epoch_month,
    timestamp_literal,
)


def evaluate(spark, expression, values, sql_type="string"):
    """Evaluate an expression on column ``x`` and return a mapping of input value to result."""
    df = create_local_df(spark, [{"x": value} for value in values], {"x": sql_type})
    return dict(df.select("x", expression).collect())


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    expected = {
        f"{WHITE_SPACE}a \t b{WHITE_SPACE}": "a \t b",
        WHITE_SPACE: "",
        "\N{ZERO WIDTH SPACE}a\x1f": "\N{ZERO WIDTH SPACE}a\x1f",
        "voilà": "voilà",
        None: None,
    }
    assert evaluate(spark, strip("x"), expected) == expected


def test_title_case_matches_python(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("aZéЖяñ茶3 '-_.\t", k=rng.randrange(12)))
        for _ in range(500)
    ]
    texts += ["ΟΔΟΣ ΜΕΓΑΣ", "straße", "ǆungla", "ﬁne", "İzmir"]
    assert evaluate(spark, title_case("x"), texts) == {
        text: text.title() for text in texts
    }


def test_timestamp_parsing_accepts_only_supported_formats(spark):
    valid_inputs = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "\t2024-02-29 23:59:59.5Z\xa0": datetime(2024, 2, 29, 23, 59, 59, 500000),
    }
    invalid_inputs = [
        "2025-02-29",
        "2025",
        "2025-03-09Z",
        "2025-03-09T10:00",
        "2025-03-09T10:00:00+01:00",
        "0000-01-01",
    ]
    invalid_inputs += [
        "2025-03-09T23:59:60",
        "2025-03-09T10:00:00.1234567",
        "09/03/2025",
        "today",
        "",
    ]
    expected = valid_inputs | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, read_time("x"), expected) == expected
    assert evaluate(spark, read_date("x"), expected) == {
        text: ts and ts.date() for text, ts in expected.items()
    }


def test_number_parsing_accepts_only_supported_formats(spark):
    valid_inputs = {
        "2": 2.0,
        " +2.0\xa0": 2.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E1": -10.0,
        "999999999.99": 999999999.99,
    }
    invalid_inputs = [
        "1e9",
        "-1e9",
        "1e999",
        "12,50",
        "5d",
        "NaN",
        "Infinity",
        "0x1p3",
        "1\x00",
        ".",
        "1.2.3",
        "-",
        "",
    ]
    expected = valid_inputs | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, read_number("x"), expected) == expected


def test_prices_are_rounded_from_exact_decimal_strings(spark):
    cases = {
        "1.005": "1.01",
        "2.675": "2.68",
        "1.00499999999999999999": "1",
        "5e-3": "0.01",
        "1e-999999999": "0",
    }
    expected = {text: Decimal(price) for text, price in cases.items()}
    assert (
        evaluate(spark, parse_exact_decimal("x", read_number("x")), expected)
        == expected
    )


def test_pos_rounding_matches_numpy(spark):
    amounts = [thousandths / 1000 for thousandths in range(5, 5000, 5)]
    expected = {amount: Decimal(str(numpy.round(amount, 2))) for amount in amounts}
    assert evaluate(spark, round_like_pos(col("x")), amounts, "double") == expected


def test_ratio_rounds_correctly_near_half_cent_boundary(spark):
    divisors = [
        Decimal(text) for text in ("200", "-200", "0.03", "7", "2000000000000000")
    ]
    pairs = [
        {
            "a": (divisor * Decimal(quotient)).quantize(Decimal("0.01"))
            + Decimal(offset),
            "b": divisor,
        }
        for divisor in divisors
        for quotient in ("0.005", "-1.005", "49.995")
        for offset in ("-0.01", "0", "0.01")
    ]
    results = (
        create_local_df(spark, pairs, {"a": MONEY_TYPE, "b": MONEY_TYPE})
        .select("a", "b", ratio("a", "b"))
        .collect()
    )
    with localcontext(prec=60):
        for dividend, divisor, quotient in results:
            assert quotient == (dividend / divisor).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )


def test_percentages_require_positive_denominator(spark):
    denominators = [-4, 0, 4]
    assert evaluate(spark, margin_percent(lit(1), "x"), denominators, "int") == {
        -4: 0,
        0: 0,
        4: 25,
    }
    assert evaluate(spark, growth_percent(lit(5), "x"), denominators, "int") == {
        -4: None,
        0: None,
        4: 25,
    }


def test_timestamps_are_independent_of_session_timezone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    tz_aware_ts = datetime(2025, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    row = (
        spark.range(1)
        .select(
            truncate_to_hour(timestamp_literal(dst_gap_ts)),
            timestamp_literal(tz_aware_ts),
        )
        .first()
    )
    assert tuple(row) == (datetime(2025, 3, 9, 2), datetime(2025, 1, 1))


def test_epoch_month_converts_to_month_end(spark):
    expected = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(1969, 12, 31): date(1969, 12, 31),
    }
    assert evaluate(spark, month_end(epoch_month("x")), expected, "date") == expected
