"""Edge inputs: repeated JSON keys, stray newlines, files out of order, chains of edits."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from duesbook.functions.ledger import valid_month
from duesbook.functions.text import is_json
from duesbook.operators import changes, models
from duesbook.sources.requests import parse_request_bodies, parse_requests
from duesbook.sources.tables import ALL_TABLES, read_table
from duesbook.streaming import request_streams
from tests.conftest import data_root


def test_repeated_keys_keep_the_last_value(spark):
    bodies = ['{"username": "a", "username": "b", "user_id": 4}', '{"username": "a", "user_id": 5}', '{"username": "a"',
              '{"user_id": 1, "user_id": 2} x', "[1]", None]
    schema = ALL_TABLES["requests"].schema
    now = dt.datetime(2025, 1, 1)
    known = {"ts": now, "received_at": now, "method": "POST"}
    raw = spark.createDataFrame([tuple({**known, "request_id": i, "body": b}.get(f.name) for f in schema)
                                 for i, b in enumerate(bodies)], schema)
    got = {r.request_id: (r.body_valid, r.username, r.user_id) for r in parse_request_bodies(raw).collect()}
    assert got[0] == (True, "b", 4) and got[1] == (True, "a", 5) and got[2] == got[4] == got[5] == (False, None, None)
    assert [r[0] for r in raw.orderBy("request_id").select(is_json(F.col("body"))).collect()][:3] == [True, True, False]


def test_month_ends_with_the_text(spark):
    df = spark.createDataFrame([("2024-03",), ("2024-03\n",), ("2024-13",)], "m string")
    assert [r[0] for r in df.select(valid_month("m")).collect()] == [True, False, False]


def test_edits_behind_a_freed_name_apply(spark):
    user, edit = ALL_TABLES["users"].schema, ALL_TABLES["user_updates"].schema
    at = dt.datetime(2025, 1, 1)

    def row(schema, **v):
        base = {"password": "x", "full_name": "n", "role": "member", "is_active": True, "changed_by": 1, "changed_at": at}
        return tuple({**base, **v}.get(f.name) for f in schema)

    users = spark.createDataFrame([row(user, id=i + 1, username=n) for i, n in enumerate("abcd")], user)
    wanted = [(2, "a"), (1, "z"), (3, "a"), (4, "c")]
    edits = spark.createDataFrame([row(edit, change_id=i + 1, user_id=u, username=n, changed_at=at + dt.timedelta(hours=i))
                                   for i, (u, n) in enumerate(wanted)], edit)
    assert sorted(r.change_id for r in changes.resolve_user_edits(users, edits).collect()) == [2, 3, 4]


def test_quiet_category_is_forecast_as_zero(spark):
    rows = [(1, "2023-01", "Rent", 10.0, "paid"), (2, "2025-01", "Food", 8.0, "paid")]
    expenses = spark.createDataFrame(rows, "id long, month_year string, category string, amount double, status string")
    expenses = expenses.withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    got = {r.category: (float(r.forecast_amount), r.months_used) for r in models.expense_forecast(expenses).collect()}
    assert got["rent"] == (0.0, 0) and got["food"][0] > 0


def test_request_files_in_any_order(spark):
    raw = read_table(spark, data_root("sf0.001"), "requests")
    folder = tempfile.mkdtemp(prefix="run-")
    raw.repartitionByRange(5, "received_at").write.parquet(f"{folder}/parts")
    os.makedirs(f"{folder}/requests.parquet")
    files = sorted(f for f in os.listdir(f"{folder}/parts") if f.endswith(".parquet"))
    for age, i in enumerate([1, 2, 0, 3, 4, 2]):  # the third file is delivered twice
        to = f"{folder}/requests.parquet/{age}.parquet"
        with open(f"{folder}/parts/{files[i]}", "rb") as a, open(to, "wb") as b:
            b.write(a.read())
        os.utime(to, (1_700_000_000 + age, 1_700_000_000 + age))
    got = request_streams.ingest_requests(spark, folder, f"{folder}/out", f"{folder}/progress", max_files_per_trigger=1)
    want = parse_requests(raw)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).isEmpty()
