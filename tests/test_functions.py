import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from riskloom.functions.dates import age_on, utc_date
from riskloom.functions.numbers import (
    parse_plain_number,
    rounded_quotient,
    to_thousandths,
)
from riskloom.operators.relational import (
    create_literal_df,
    top_n_per_key,
    join_null_safe,
    join_salted,
    symmetric_difference,
)
from tests.support import assert_same_rows, collect_sorted


def test_parses_only_plain_decimal_strings(spark):
    valid_cases = {
        "60": "60.000000",
        "59.5": "59.500000",
        ".5": "0.500000",
        "+61": "61.000000",
        "-1": "-1.000000",
        "-0.0000005": "-0.000001",
        "9" * 21: "9" * 21 + ".000000",
    }
    invalid_cases = [
        ".",
        "1.",
        "1..2",
        "1e2",
        "1a",
        "60 ",
        "60\n",
        "",
        "٦٠",
        "9" * 22,
        None,
    ]
    df = create_literal_df(
        spark, "text string", [(text,) for text in (*valid_cases, *invalid_cases)]
    )
    assert dict(collect_sorted(df, "text", parse_plain_number("text"))) == {
        **valid_cases,
        **dict.fromkeys(invalid_cases),
    }


def test_rounded_quotient_matches_decimal_half_up_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randrange(-60, 60), rng.choice([-10, -4, -3, 2, 7, 10]))
        for _ in range(300)
    ]
    df = create_literal_df(spark, "a bigint, b bigint", [*pairs, (5, 0)])
    expected = {
        (a, b): int((Decimal(a) / b).quantize(1, ROUND_HALF_UP)) for a, b in pairs
    }
    actual = {
        (a, b): result
        for a, b, result in collect_sorted(df, "a", "b", rounded_quotient("a", "b"))
    }
    assert actual == {**expected, (5, 0): None}


def test_to_thousandths_rounds_from_decimal_representation(spark):
    df = create_literal_df(spark, "value double", [(1.005,), (0.2865,), (-0.0005,)])
    assert collect_sorted(df, to_thousandths("value")) == [-1, 287, 1005]


def test_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps_df = create_literal_df(
        session, "text string", [("2024-03-01 23:30:00Z",), ("1969-12-31 23:59:59Z",)]
    )
    assert collect_sorted(timestamps_df, utc_date("timestamp(text)")) == [
        "1969-12-31",
        "2024-03-01",
    ]


def test_age_uses_average_year_length(spark):
    birth_dates = [(date(1959, 1, 31),), (date(1959, 2, 2),), (date(2024, 2, 2),)]
    assert collect_sorted(
        create_literal_df(spark, "born date", birth_dates),
        age_on("DATE'2024-02-01'", "born"),
    ) == [-1, 64, 65]


def test_literal_df_preserves_special_characters(spark):
    strings = ["back\\slash", "it's", "line\nbreak", "α"]
    assert (
        collect_sorted(
            create_literal_df(spark, "text string", [(text,) for text in strings]),
            "text",
        )
        == strings
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = create_literal_df(spark, "key string, b int", [(None, 3), ("", 4)])
    assert collect_sorted(join_null_safe(left_df, right_df, ["key"], "full")) == [
        (None, 1, 3),
        ("", None, 4),
        ("x", 2, None),
    ]


def test_salted_join_distributes_skewed_key_and_matches_unsalted_join(spark):
    left_df = spark.range(900).selectExpr("if(id < 800, 0, id) AS key", "id AS a")
    right_df = spark.range(797, 803).selectExpr("if(id < 800, 0, id) AS key", "id AS b")
    joined_df = join_salted(left_df, right_df, ["key"], slice_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        len(set(collect_sorted(joined_df.filter("key = 0"), "spark_partition_id()")))
        > 4
    )


def test_returns_top_n_rows_per_key(spark):
    df = create_literal_df(
        spark, "key string, n int", [("a", 1), ("a", 3), ("a", 3), (None, 2)]
    )
    assert collect_sorted(top_n_per_key(df, ["key"], "n DESC", 2)) == [
        (None, 2),
        ("a", 3),
        ("a", 3),
    ]


def test_symmetric_difference_ignores_duplicates_and_matches_nulls(spark):
    expected_df = create_literal_df(spark, "n int", [(1,), (1,), (2,), (None,)])
    actual_df = create_literal_df(spark, "n int", [(2,), (2,), (3,), (None,)])
    assert collect_sorted(symmetric_difference(expected_df, actual_df)) == [
        (1, True),
        (3, False),
    ]
