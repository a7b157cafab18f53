"""Tests for unique-key checks on tables with a monthly grain."""

from riskloom.operators.checks import count_duplicates
from riskloom.operators.relational import create_literal_df
from tests.test_scalability import count_shuffled_rows


def test_month_end_keys_shuffle_one_row_per_member_year(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    month_end = "last_day(make_date(2024, int(id % 12) + 1, 1)) AS day"
    df = session.range(1200, numPartitions=2).selectExpr(
        "id DIV 12 AS member", month_end
    )
    original_count = type(df).count
    shuffled_row_counts = []

    def count_spy(counted_df):
        shuffled_row_counts.append(count_shuffled_rows(counted_df))
        return original_count(counted_df)

    monkeypatch.setattr(type(df), "count", count_spy)
    assert count_duplicates(df, ["member", "day"]) == (0, 0)
    assert shuffled_row_counts == [100]


def test_only_identical_dates_count_as_duplicate_keys(spark):
    unique_dates = ["2024-01-30", "2024-02-29", "2025-01-31"]
    dates = [*unique_dates, "2024-01-31", "2024-01-31", None, None, None]
    df = create_literal_df(
        spark, "member string, day date", [("a", day) for day in dates] + [("b", None)]
    )
    assert count_duplicates(df, ["member", "day"]) == (2, 5)
