"""Sketch-based and learned queries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from duesbook.operators import analytics as N
from duesbook.operators import graph as G
from duesbook.operators import models as M
from duesbook.sources.requests import parse_requests
from duesbook.sources.tables import read_table
from tests.conftest import data_root


def test_distinct_members_estimates(spark):
    d = read_table(spark, data_root("sf0.01"), "monthly_contributions")
    est = {r.month_year: r for r in N.approx_distinct_members_per_month(d).collect()}
    exact = (d.groupBy(F.rtrim("month_year").alias("m"))
             .agg(F.count_distinct("member_id").alias("a"),
                  F.count_distinct(F.when(F.lower(F.rtrim("status")) == "paid", F.col("member_id"))).alias("p"))
             .collect())
    for r in exact:
        assert abs(est[r.m].members_est - r.a) <= 0.05 * r.a
        assert abs(est[r.m].paying_est - r.p) <= 0.05 * r.p


def test_quantiles_within_rank_error(spark):
    d = read_table(spark, data_root("sf0.01"), "monthly_contributions").dropDuplicates(["id"])
    got = {r.month_year: r for r in N.approx_dues_quantiles(d).collect()}
    by_month = {}
    for r in d.select(F.rtrim("month_year").alias("m"), "amount").collect():
        by_month.setdefault(r.m, []).append(r.amount)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m].rows == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, got[m].median), (0.9, got[m].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters(spark):
    r = read_table(spark, data_root("sf0.01"), "requests").dropDuplicates(["request_id"])
    n = r.count()
    got = {x.ip_address: x.requests_est for x in N.heavy_hitter_sources(r).collect()}
    exact = {x.ip_address: x["count"] for x in r.filter(F.col("ip_address").isNotNull())
             .groupBy("ip_address").count().collect()}
    assert len(got) <= 10
    for ip, c in exact.items():
        if c >= 0.05 * n:
            assert ip in got
    for ip, e in got.items():
        assert exact[ip] >= 0.01 * n and abs(e - exact[ip]) <= 0.005 * n


def test_components_match_union_find(spark):
    users = read_table(spark, data_root("sf0.01"), "users")
    edges = G.account_links(users).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for e in edges:
        by_key.setdefault(e.key, []).append(e.id)
    for ids in by_key.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for e in edges:
        groups.setdefault(find(e.id), set()).add(e.id)
    expected = {u: (min(g), len(g)) for g in groups.values() if len(g) > 1 for u in g}
    got = {r.user_id: (r.group_id, r.group_size) for r in G.duplicate_account_groups(users).collect()}
    assert got == expected


def test_default_risk_is_calibrated(spark):
    root = data_root("sf0.01")
    d, u = read_table(spark, root, "monthly_contributions"), read_table(spark, root, "users")
    model, feats = M.fit_default_risk(d, u)
    scores = M.score_default_risk(model, feats).join(feats.select("member_id", "labeled", "overdue"), "member_id")
    agg = scores.agg(F.sum(F.col("risk") * F.col("labeled")).alias("s"), F.sum("labeled").alias("n"),
                     F.sum("overdue").alias("o"), F.min("risk").alias("lo"), F.max("risk").alias("hi")).first()
    assert 0.0 <= agg.lo <= agg.hi <= 1.0
    assert abs(agg.s / agg.n - agg.o / agg.n) <= 0.02


def test_daily_login_names(spark):
    from duesbook.functions.ledger import utc_date
    from duesbook.functions.text import strip_white

    parsed = parse_requests(read_table(spark, data_root("sf0.01"), "requests"))
    got = {r.day: r for r in N.approx_daily_login_names(parsed).collect()}
    a = parsed.filter((F.col("method") == "POST") & (F.col("action") == "login") & F.col("username").isNotNull())
    exact = (a.groupBy(utc_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_distinct(F.collate(strip_white(F.col("username")), "UNICODE_CI_AI")).alias("d"))
             .collect())
    assert len(exact) == len(got)
    for r in exact:
        assert got[r.day].attempts == r.n
        assert abs(got[r.day].names_est - r.d) <= 0.05 * r.d
