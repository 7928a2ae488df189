"""Forecasts and anomaly scores against direct computations on small built inputs."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from duesbook.operators import models as M
from duesbook.sources.requests import PARSED_COLUMNS
from duesbook.sources.tables import AUDIT_LOGS, EXPENSES, read_table
from tests.conftest import data_root
from tests.test_reports_golden import _frame


def test_expense_forecast_is_weighted_recent_mean(spark):
    rows = [
        (1, "2024-01", " Food ", D("100.00"), "paid"), (2, "2024-02", "food", D("300.00"), "paid"),
        (3, "2024-02", "food", D("50.00"), "pending"), (4, "2024-03", "rent", D("1000.00"), "PAID"),
        (4, "2024-03", "rent", D("1000.00"), "PAID"),   # an exact copy
        (5, "2023-01", "food", D("999.00"), "paid"),     # older than the window
    ]
    exp = _frame(spark, EXPENSES, rows, ["id", "month_year", "category", "amount", "status"])
    got = {r.category: r for r in M.expense_forecast(exp, window_months=6).collect()}
    total_w = sum(0.5 ** k for k in range(6))
    # Latest month is 2024-03 (age 0); food has 2024-02 (age 1) and 2024-01 (age 2).
    assert got["food"].forecast_month == "2024-04"
    assert float(got["food"].forecast_amount) == round((300 * 0.5 + 100 * 0.25) / total_w, 2)
    assert float(got["rent"].forecast_amount) == round(1000 / total_w, 2)
    assert got["food"].months_used == 2


def test_login_anomaly_flags_a_burst(spark):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = []
    rid = 0
    # Made-up traffic: one failed login a day from 10.0.0.1 for 20 days, then 30 in one day.
    for day in range(21):
        n = 30 if day == 20 else 1
        for _ in range(n):
            rid += 1
            ts = base + dt.timedelta(days=day, seconds=rid)
            rows.append({"request_id": rid, "ts": ts, "received_at": ts, "method": "POST", "action": "login",
                         "username": f"user{rid % 3}", "password": "x", "password_ok": False,
                         "ip_address": "10.0.0.1"})
    parsed = spark.createDataFrame([tuple(r.get(c) for c in PARSED_COLUMNS) for r in rows],
                                   "request_id long, ts timestamp, received_at timestamp, method string, action string, "
                                   "body_valid boolean, user_id long, username string, password string, confirm_password string, "
                                   "full_name string, email string, phone string, password_hash string, password_ok boolean, "
                                   "ip_address string, user_agent string")
    audit = spark.createDataFrame([], AUDIT_LOGS.schema)
    scores = M.login_anomaly_score(parsed, audit).orderBy(F.desc("score")).collect()
    top = scores[0]
    assert top.day == (base + dt.timedelta(days=20)).date() and top.failures == 30
    assert top.score > 5 and all(s.score < 5 for s in scores[1:])


def test_identical_features_get_identical_risk(spark):
    root = data_root("sf0.01")
    d, u = read_table(spark, root, "monthly_contributions"), read_table(spark, root, "users")
    model, feats = M.fit_default_risk(d, u)
    scored = M.score_default_risk(model, feats).join(feats, "member_id")
    spread = (scored.groupBy(*M.RISK_FEATURES)
              .agg((F.max("risk") - F.min("risk")).alias("spread")).agg(F.max("spread")).first()[0])
    assert spread == 0.0
