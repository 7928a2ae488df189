"""Account edits and keyed updates against a one-edit-at-a-time reference."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from duesbook.operators import changes as X
from duesbook.sources.tables import MONTHLY_CONTRIBUTIONS, read_table
from tests.bruteforce import fold_text
from tests.conftest import data_root
from tests.test_reports_golden import _frame

EDIT = ["username", "full_name", "email", "phone", "role", "is_active"]


def sequential_edits(users, updates):
    state = {u["id"]: dict(u) for u in users}
    audit = []
    for e in sorted((u for u in updates if u["user_id"] in state),
                    key=lambda x: (x["changed_at"], x["change_id"])):
        key = fold_text(e["username"])
        if any(fold_text(u["username"]) == key for i, u in state.items() if i != e["user_id"]):
            continue
        before = state[e["user_id"]]
        changed = (fold_text(before["username"]) != key
                   or (before["role"] or "").lower().rstrip() != (e["role"] or "").lower().rstrip()
                   or before["is_active"] != e["is_active"])
        if changed:
            audit.append((e["change_id"], e["user_id"],
                          {"username": before["username"], "role": before["role"],
                           "is_active": int(before["is_active"])},
                          {"username": e["username"], "role": e["role"], "is_active": int(e["is_active"])}))
        after = dict(before)
        after.update({c: e[c] for c in EDIT})
        after["updated_at"] = e["changed_at"]
        state[e["user_id"]] = after
    return state, audit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_edits_match_reference(spark, scale):
    root = data_root(scale)
    users, updates = read_table(spark, root, "users"), read_table(spark, root, "user_updates")
    applied = X.resolve_user_edits(users, updates)
    want_state, want_audit = sequential_edits([u.asDict() for u in users.collect()],
                                              [u.asDict() for u in updates.collect()])
    got_state = {r.id: r.asDict() for r in X.apply_user_updates(users, applied).collect()}
    assert got_state == want_state
    got_audit = sorted((r.change_id, r.user_id, json.loads(r.old_value), json.loads(r.new_value))
                       for r in X.user_change_audit(users, applied).collect())
    assert got_audit == sorted(want_audit, key=lambda a: a[0])


def test_update_stamps_only_real_changes(spark):
    day = dt.date(2024, 1, 1)
    stamp = dt.datetime(2026, 2, 1)
    rows = _frame(spark, MONTHLY_CONTRIBUTIONS, [
        (1, "2024-01", 2, D("1.00"), "paid", None), (2, "2024-01", 2, D("1.00"), "Paid ", None),
        (3, "2024-01", 2, D("1.00"), "pending", day)],
        ["id", "month_year", "member_id", "amount", "status", "payment_date"])
    changes = spark.createDataFrame([(1, "paid", None), (2, "paid", None), (3, "pending", None)],
                                    "id long, status string, payment_date date")
    out = {r.id: r for r in X.update_rows(rows, changes, now=F.lit(stamp)).collect()}
    assert out[1].updated_at is None                        # nothing changed
    assert out[2].status == "paid" and out[2].updated_at == stamp
    assert out[3].payment_date is None and out[3].updated_at == stamp   # a value cleared to NULL


def test_trigger_style_user_update_and_audit(spark):
    from duesbook.sources.tables import USERS

    users = _frame(spark, USERS, [(2, "ana", "member", True, "a@x"), (3, "ben", "member", True, "b@x"),
                                  (4, "cy", "member", True, "c@x")],
                   ["id", "username", "role", "is_active", "email"])
    changes = spark.createDataFrame([(2, "Ana", "member", True, "a@x"),      # case only
                                     (3, "ben", "member", True, None),        # email cleared
                                     (4, "cy", "admin", True, "c@x")],        # role change
                                    "id long, username string, role string, is_active boolean, email string")
    stamp = dt.datetime(2026, 2, 1)
    after, audit = X.update_users(users, changes, F.lit(stamp))
    assert {r.id: r.updated_at for r in after.collect()} == {2: stamp, 3: stamp, 4: stamp}
    rows = audit.collect()
    assert [(r.user_id, json.loads(r.old_value)["role"], json.loads(r.new_value)["role"]) for r in rows] == [
        (4, "member", "admin")]


def test_enum_canonicalization_stamps_only_changed_rows(spark):
    from functools import reduce

    from pyspark.sql import DataFrame

    from duesbook.plans import change_jobs

    root = data_root("odd")
    out = change_jobs.update_rows_changed_only(spark, root)
    raw = reduce(DataFrame.unionByName, [
        read_table(spark, root, t).dropDuplicates(["id"])
        .select(F.lit(t).alias("table_name"), "id", "status", "payment_method", "updated_at")
        for t in ("monthly_contributions", "penalties", "expenses")])
    j = out.alias("o").join(raw.alias("r"), ["table_name", "id"])
    changed = (~F.col("r.status").eqNullSafe(F.lower(F.rtrim("r.status")))
               | ~F.col("r.payment_method").eqNullSafe(F.lower(F.rtrim("r.payment_method"))))
    stamped = F.col("o.updated_at") == F.lit(change_jobs.MAINTENANCE_TIME)
    bad = j.filter((changed & ~stamped) | (~changed & ~F.col("o.updated_at").eqNullSafe(F.col("r.updated_at"))))
    assert out.count() == raw.count() and bad.count() == 0
    assert j.filter(changed).count() > 0
