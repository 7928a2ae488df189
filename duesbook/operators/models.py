"""Learned and statistical scores: dues default risk, expense forecasts, login anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.ledger import month_index, month_key, norm_enum, status_is, utc_date, valid_month
from duesbook.functions.text import strip_white
from duesbook.operators.prep import drop_copies, money
from duesbook.workspace import materialize

RISK_FEATURES = ["log_rows", "mean_amount", "share_pending", "share_partial", "late_pay_share",
                 "is_active", "tenure_months"]


def member_risk_features(contributions: DataFrame, users: DataFrame) -> DataFrame:
    """Per-member features from dues history and the account, plus labeled-row counts.

    Features never include the overdue label itself: volume, typical amount,
    shares of pending and partial entries, how often payment came after the
    month, activity and tenure.
    """
    d = drop_copies(contributions.select("id", "month_year", "member_id", "amount", "status",
                                         "payment_date"))
    s = norm_enum("status")
    late = (F.col("payment_date").isNotNull() & valid_month(F.rtrim("month_year"))
            & (F.date_format("payment_date", "yyyy-MM") > F.rtrim("month_year")))
    g = (d.groupBy("member_id")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.count(F.when(s.isNotNull(), 1)).alias("labeled"),
              F.count(F.when(s == "overdue", 1)).alias("overdue"),
              F.avg(F.col("amount").cast("double")).alias("mean_amount"),
              F.avg(F.when(s == "pending", 1.0).otherwise(0.0)).alias("share_pending"),
              F.avg(F.when(s == "partial", 1.0).otherwise(0.0)).alias("share_partial"),
              F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_pay_share"),
              F.min(F.when(valid_month(F.rtrim("month_year")),
                           F.to_date(F.concat(F.rtrim("month_year"), F.lit("-01"))))).alias("first_month")))
    u = users.select(F.col("id").alias("member_id"), "is_active", "created_at")
    j = g.join(u, "member_id", "left")
    return j.select(
        "member_id", "labeled", "overdue",
        F.log1p(F.col("rows").cast("double")).alias("log_rows"),
        F.coalesce("mean_amount", F.lit(0.0)).alias("mean_amount"),
        "share_pending", "share_partial", "late_pay_share",
        F.coalesce(F.col("is_active").cast("double"), F.lit(0.0)).alias("is_active"),
        F.coalesce(F.months_between(F.lit("2026-02-01").cast("date"),
                                    F.coalesce(F.to_date("created_at"), F.col("first_month"))),
                   F.lit(0.0)).cast("double").alias("tenure_months"))


def fit_default_risk(contributions: DataFrame, users: DataFrame):
    """Fit a logistic regression of a dues row ending overdue on its member's features.

    Training rows are labeled dues rows (members weighted by their labeled
    rows); with an intercept and no penalty the fitted probabilities average to
    the observed overdue share over the training rows.  Returns (model, features).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = member_risk_features(contributions, users).filter(F.col("labeled") > 0)
    # One weighted row per (member, label) instead of one row per dues entry.
    train = (feats.select("*", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("overdue").cast("double").alias("w")),
        F.struct(F.lit(0.0).alias("label"), (F.col("labeled") - F.col("overdue")).cast("double").alias("w"))
    )).alias("lw")).select("*", "lw.label", "lw.w").drop("lw").filter(F.col("w") > 0))
    # One row per (member, label): small, and read once per optimizer iteration.
    train = materialize(train)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                           regParam=0.0, maxIter=30, tol=1e-6, standardization=False),
    ])
    return pipe.fit(train), feats


def score_default_risk(model, feats: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(feats)
    return scored.select("member_id", vector_to_array("probability")[1].alias("risk"))


def expense_forecast(expenses: DataFrame, window_months: int = 6) -> DataFrame:
    """Next month's paid spending per category: an exponentially weighted mean of the
    category's monthly paid totals over its last ``window_months`` calendar months
    (months without spending count as zero), with the history used."""
    e = drop_copies(expenses.select("id", "month_year", "category", "amount", "status"))
    e = e.filter((norm_enum("status") == "paid") & valid_month(F.rtrim("month_year")))
    monthly = (e.groupBy(F.lower(strip_white(F.col("category"))).alias("category"),
                         month_index(F.rtrim("month_year")).alias("mi"))
               .agg(F.sum("amount").alias("paid")))
    last_mi = monthly.select(F.max("mi")).first()[0]
    if last_mi is None:
        return monthly.select("category", F.lit(None).cast("string").alias("forecast_month"),
                              F.lit(None).cast("decimal(38,2)").alias("forecast_amount"),
                              F.lit(0).alias("months_used"))
    alpha = 0.5
    recent = F.col("mi") > last_mi - window_months
    age = F.lit(last_mi) - F.col("mi")
    weight = F.pow(F.lit(1 - alpha), age)
    total_w = sum((1 - alpha) ** k for k in range(window_months))
    # A category without recent spending is forecast as zero.
    g = monthly.groupBy("category").agg(
        F.sum(F.when(recent, F.col("paid").cast("double") * weight).otherwise(0.0)).alias("wsum"),
        F.count(F.when(recent, 1)).alias("months_used"))
    nxt = last_mi + 1
    month_txt = f"{nxt // 12:04d}-{nxt % 12 + 1:02d}"
    return g.select("category", F.lit(month_txt).alias("forecast_month"),
                    money(F.round(F.col("wsum") / F.lit(total_w), 2)).alias("forecast_amount"),
                    "months_used")


def dues_forecast(contributions: DataFrame, window_months: int = 24) -> DataFrame:
    """Paid dues to expect from each member in the month after the latest one.

    A member's own monthly average over the last ``window_months`` months, unpaid ones
    included, is drawn towards the average of all members.  How far follows from the
    history: the more payments vary from month to month, compared with how much members
    differ from each other, the less a member's own average says.
    """
    month = month_key()
    d = drop_copies(contributions.where(valid_month(month)).select("id", "member_id", month_index(month).alias("mi"), "amount", "status"))
    paid = F.sum(F.when(status_is("paid"), F.col("amount").cast("double")).otherwise(0.0)).alias("paid")
    monthly = materialize(d.groupBy("member_id", "mi").agg(paid))
    span = monthly.agg(F.min("mi").alias("first"), F.max("mi").alias("last")).first()
    if span["last"] is None:
        return monthly.select("member_id", F.lit("").alias("month"), F.col("paid").alias("expected_paid"))
    n, following = min(window_months, span["last"] - span["first"] + 1), span["last"] + 1
    recent = F.when(F.col("mi") > span["last"] - n, F.col("paid")).otherwise(0.0)
    members = monthly.groupBy("member_id").agg((F.sum(recent) / n).alias("own"), (F.sum(recent * recent) / n).alias("square"))
    noise = (F.col("square") - F.col("own") * F.col("own")) / max(n - 1, 1)  # of the member's average
    group = members.agg(F.avg("own").alias("mean"), F.coalesce(F.var_pop("own"), F.lit(0.0)).alias("spread"),
                        F.avg(noise).alias("noise")).first()
    trust = max(0.0, 1 - group["noise"] / group["spread"]) if group["spread"] > 0 else 0.0
    expected = F.greatest(F.lit(0.0), group["mean"] + trust * (F.col("own") - group["mean"]))
    return members.select("member_id", F.lit(f"{following // 12:04d}-{following % 12 + 1:02d}").alias("month"),
                          expected.alias("expected_paid"))


def login_anomaly_score(parsed: DataFrame, audit: DataFrame, history_days: int = 28) -> DataFrame:
    """Score each (source address, UTC day) by how far its failed logins depart from that
    source's own recent days.

    Failed attempts are POST logins whose password was not confirmed upstream;
    successful logins come from the audit log.  The score is a z-score of the
    day's failures against the previous ``history_days`` days of the same source
    (missing days count as none), with a floor on the deviation so that new
    sources are not scored on no history.
    """
    logins = parsed.filter((F.col("method") == "POST") & (F.col("action") == "login"))
    fails = (logins.filter(~F.coalesce(F.col("password_ok"), F.lit(False)))
             .groupBy("ip_address", utc_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("failures"),
                  F.count_distinct(F.lower(strip_white(F.col("username")))).alias("names_tried")))
    ok = (audit.filter(F.col("action") == "login")
          .groupBy("ip_address", utc_date("created_at").alias("day"))
          .agg(F.count(F.lit(1)).alias("successes")))
    daily = fails.join(ok, ["ip_address", "day"], "full").fillna(0, ["failures", "successes", "names_tried"])
    d = F.unix_date("day")
    w = Window.partitionBy("ip_address").orderBy(d).rangeBetween(-history_days, -1)
    hist = daily.select("*", F.sum("failures").over(w).alias("s1"),
                        F.sum(F.col("failures") * F.col("failures")).over(w).alias("s2"))
    n = F.lit(float(history_days))
    mean = F.coalesce(F.col("s1"), F.lit(0)) / n
    var = F.coalesce(F.col("s2"), F.lit(0)) / n - mean * mean
    std = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(1.0))
    return hist.select("ip_address", "day", "failures", "successes", "names_tried",
                       mean.alias("baseline_failures"),
                       ((F.col("failures") - mean) / std).alias("score"))
