"""Account versions, standing at the time of an act, and restated balances."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from duesbook.operators import changes as X
from duesbook.operators import history as H
from duesbook.plans import history_jobs as J
from duesbook.plans import ledger_reports
from duesbook.sources.tables import USER_UPDATES, USERS, read_table
from tests.bruteforce import fold_text
from tests.conftest import data_root
from tests.test_reports_golden import _frame

PROFILE = X.EDITABLE_ACCOUNT_COLUMNS


def slow_versions(users, updates):
    """Edits one after another; per account a list of (valid_from, profile)."""
    versions = {u.id: [(u.created_at, [u[c] for c in PROFILE])] for u in users}
    names = {u.id: fold_text(u.username) for u in users}
    for e in sorted(updates, key=lambda e: (e.changed_at, e.change_id)):
        if e.user_id not in names or any(n == fold_text(e.username) for i, n in names.items() if i != e.user_id):
            continue
        names[e.user_id] = fold_text(e.username)
        profile = [e[c] for c in PROFILE]
        if versions[e.user_id][-1][1] != profile:
            versions[e.user_id].append((e.changed_at, profile))
    return versions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_and_standing_match_sequential_edits(spark, scale):
    root = data_root(scale)
    versions = slow_versions(read_table(spark, root, "users").collect(), read_table(spark, root, "user_updates").collect())
    expected = {(u, n): (since, v[n][0] if n < len(v) else None, *profile)
                for u, v in versions.items() for n, (since, profile) in enumerate(v, 1)}
    history = J.account_history(spark, root)
    assert history.columns == ["user_id", "version", "valid_from", "valid_to", *PROFILE]
    assert {(r[0], r[1]): tuple(r[2:]) for r in history.collect()} == expected

    findings = {}
    for table, account, time in H.ACTS:
        for r in read_table(spark, root, table).collect():
            user, at = r[account], r[time]
            if user is None or at is None:
                continue
            held = [p for since, p in versions.get(user, []) if since is None or since <= at]
            role, active = held[-1][4:6] if held else (None, None)
            finding = ("no_account" if user not in versions else "before_account" if not held else
                       "inactive" if not active else "not_admin" if role.rstrip(" ").lower() != "admin" else None)
            if finding:
                findings[table, r.id] = (user, at, finding, role)
    got = J.ledger_authority_check(spark, root).collect()
    assert len(got) == len(findings) and {(r[0], r[1]): tuple(r[2:]) for r in got} == findings


def test_a_long_chain_of_names_is_settled_in_order(spark):
    """Made-up accounts: each takes the name that the one before it has just left."""
    day = dt.datetime(2025, 1, 1)
    n = 1_000
    users = _frame(spark, USERS, [(i, f"name{i}") for i in range(n)], ["id", "username"])
    # Edits of odd accounts come too early: the name they want is still taken.
    rows = [(i, i, day + dt.timedelta(minutes=i if i % 2 == 0 else i - 2), f"NAME{i - 1} " if i else "free") for i in range(n)]
    updates = _frame(spark, USER_UPDATES, rows, ["change_id", "user_id", "changed_at", "username"])
    names, expected = {i: f"name{i}" for i in range(n)}, []
    for change, user, _, name in sorted(rows, key=lambda r: (r[2], r[0])):
        if all(v != name.lower().rstrip() for u, v in names.items() if u != user):
            names[user] = name.lower().rstrip()
            expected.append(change)
    applied = X.resolve_user_edits(users, updates)
    assert sorted(r.change_id for r in applied.collect()) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_last_restatement_is_the_balance_of_the_month(spark, scale):
    root = data_root(scale)
    moves = J.balance_restatements(spark, root)
    last = moves.groupBy("month").agg(F.max_by("balance", F.coalesce("entered", F.lit(""))).alias("balance"))
    totals = {r.month: r.net_balance for r in ledger_reports.monthly_totals_all_months(spark, root).collect()}
    got = {r.month: r.balance for r in last.collect()}
    assert got and all(totals[m] == b for m, b in got.items())
