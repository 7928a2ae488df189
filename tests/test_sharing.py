"""The shared copy of a ledger names nobody and still fits together."""

import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F

from duesbook.functions.text import fold, folded_text
from duesbook.operators import sharing as S
from duesbook.plans import ledger_reports
from duesbook.plans import upkeep_jobs as U
from duesbook.sources.tables import AUDIT_LOGS, LEDGER_TABLES, USERS, read_table
from tests.bruteforce import fold_text
from tests.conftest import data_root
from tests.test_reports_golden import _frame


def test_keyed_hash_is_hmac(spark):
    for secret in ("k", "é" * 50):  # made-up secrets, one longer than a block
        got = spark.range(1).select(S.keyed_hash(F.lit("añb"), secret)).first()[0]
        assert got == hmac.new(secret.encode(), "añb".encode(), hashlib.sha256).hexdigest()


def test_folded_text_agrees_with_the_collation(spark):
    letters = [(chr(c),) for c in range(0x41, 0x180) if chr(c).isalpha()]
    df = spark.createDataFrame(letters, "x string").select("x", folded_text("x").alias("plain"))
    apart = df.where(fold("x") != fold("plain")).collect()
    assert not apart
    left = df.groupBy(fold("x").alias("k")).agg(F.count_distinct("plain").alias("n"), F.collect_set("x")).where("n > 1").collect()
    assert not left


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copy_keeps_matches_and_hides_values(spark, scale, tmp_path):
    root, out = data_root(scale), str(tmp_path / "copy")
    U.write_shared_copy(spark, root, out, "made-up secret")
    before = {t: {r.id: r for r in read_table(spark, root, t).collect()} for t in S.SHARED_TABLES}
    after = {t: {r.id: r for r in read_table(spark, out, t).collect()} for t in S.SHARED_TABLES}
    for t in S.SHARED_TABLES:
        assert read_table(spark, out, t).count() == read_table(spark, root, t).count()
        changed = {*S.LEFT_OUT[t], *S.REPLACED.get(t, ()), *LEDGER_TABLES[t].json}
        for i, row in before[t].items():
            assert all(after[t][i][c] == row[c] for c in LEDGER_TABLES[t].columns if c not in changed)
            assert not any(after[t][i][c] for c in S.LEFT_OUT[t])
    for c in S.REPLACED["users"]:
        pairs = [(r[c], after["users"][i][c]) for i, r in before["users"].items()]
        filled = [(old, new) for old, new in pairs if old is not None and old.strip(" ")]
        assert all(old == new for old, new in pairs if old is None or not old.strip(" "))
        assert not {old for old, _ in filled} & {new for _, new in filled}
        assert len({fold_text(o) for o, _ in filled}) == len({n for _, n in filled}) == len({(fold_text(o), n) for o, n in filled})
        assert max(len(new) for _, new in filled) <= USERS.lengths[c]
    names = {fold_text(r.username): after["users"][i].username for i, r in before["users"].items()}
    logged = 0
    for i, r in before["audit_logs"].items():
        for c in ("old_value", "new_value"):
            if r[c] is not None:
                old, new = json.loads(r[c]), json.loads(after["audit_logs"][i][c])
                assert new.pop("username") == names.get(fold_text(old["username"]), new.get("username")) or fold_text(old["username"]) not in names
                old.pop("username")
                assert old == new
                logged += 1
    assert logged
    # Reports on the copy give the same totals.
    assert ledger_reports.monthly_totals_all_months(spark, out).collect() == ledger_reports.monthly_totals_all_months(spark, root).collect()


def test_snapshots_of_made_up_accounts(spark):
    texts = ['{"username" : "a\\"b", "is_active":1}', '{"username":null,"role":"x"}', '{"role":"username"}', '{"username":12}',
             '{"username":"cut off', None, '{"username":"ana","username":"ben"}', '{"username":"  "}']
    rows = _frame(spark, AUDIT_LOGS, [(i, t) for i, t in enumerate(texts)], ["id", "old_value"])
    got = [r.old_value for r in S.shared_copy(rows, "audit_logs", "s").orderBy("id").collect()]
    assert [t for i, t in enumerate(got) if i in (1, 2, 4, 5, 7)] == [texts[1], texts[2], None, None, texts[7]]
    assert got[0].startswith('{"username" : "user_') and got[0].endswith('", "is_active":1}')
    assert "12}" not in got[3] and "ana" not in got[6] and "ben" not in got[6]


def test_secret_decides_the_copy(spark):
    root = data_root("sf0.001")
    one, same, other, unknown = [{r.username for r in U.share_ledger_copy(spark, root, s).collect()} for s in ("a", "a", "b", None)]
    assert one == same and not one & other and not one & unknown
