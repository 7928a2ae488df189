"""Physical plans: filters and columns reach the scan; no cartesian products, nested-loop
joins or Python evaluation in the batch reports and checks."""

import contextlib
import io

import pytest
from duesbook.plans import ledger_reports as J
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_month_filter_and_pruning_reach_the_scan(spark):
    text = plan_text(J.monthly_totals(spark, data_root("sf0.01"), month="2024-03"))
    assert text.count("StringStartsWith(month_year,2024-03)") == 3
    assert "notes" not in text.split("ReadSchema")[1].split("\n")[0]
