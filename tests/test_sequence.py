"""Rows are numbered in a global order, and move between tasks once for it."""

import datetime as dt

from duesbook.operators.sequence import number_rows
from tests.test_plans import plan_text


def test_numbers_follow_the_order_from_the_start_given(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, None if i % 10 == 0 else base + dt.timedelta(minutes=(i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, at timestamp").repartition(7)
    got = {r.id: r.seq for r in number_rows(df, ["at", "id"], start=41).collect()}
    in_order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or base, r[0]))  # rows without a time come first
    assert got == {r[0]: n for n, r in enumerate(in_order, 41)}


def test_no_rows_give_no_numbers(spark):
    assert number_rows(spark.createDataFrame([], "id long"), ["id"]).count() == 0


def test_numbered_rows_are_not_shuffled_again(spark):
    """After the ordering only the counts per partition move, never the rows with their columns."""
    df = spark.range(1000).selectExpr("id", "concat('text ', id) AS note")
    exchanges = [part.split("\n\n")[0] for part in plan_text(number_rows(df, ["id"])).split(") Exchange\n")[1:]]
    assert exchanges and not any("note" in e for e in exchanges)
