"""Normalizing the dues ledger and typing uploaded dues entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.ledger import month_key, norm_enum, valid_month
from duesbook.operators.prep import distinct_by
from duesbook.sources.tables import DUES_STATUSES, MONTHLY_CONTRIBUTIONS, PAYMENT_METHODS

# Largest dues amount accepted: 8 integer digits, 2 decimals.
MAX_DUES_INTEGER_DIGITS = 8
MAX_REFERENCE_LENGTH = 100


def _allowed(c: Column, values) -> Column:
    return c.isNull() | norm_enum(c).isin(*values)


def clean_contributions(contributions: DataFrame, users: DataFrame) -> DataFrame:
    """One row per id with a ``quarantine`` reason (NULL for kept rows).

    Months lose trailing spaces, enums are lower-cased and trimmed, references
    to missing accounts in verified_by are cleared; rows whose month, member or
    enums cannot be fixed get a reason instead.
    """
    ids = users.select(F.col("id").alias("_uid")).distinct()
    # A few officers verify most rows, so only the ids that occur are looked up among the accounts.
    verifiers = contributions.select(F.col("verified_by").alias("_uid")).distinct().join(ids, "_uid", "left_semi")
    d = distinct_by(contributions)
    d = d.withColumns({"month_year": month_key("month_year"),
                       "status": norm_enum("status"),
                       "payment_method": norm_enum("payment_method")})
    d = (d.join(ids.withColumnRenamed("_uid", "member_id").withColumn("_member_ok", F.lit(True)),
                "member_id", "left")
         .join(verifiers.withColumnRenamed("_uid", "verified_by").withColumn("_verifier_ok", F.lit(True)),
               "verified_by", "left"))
    reason = (F.when(~valid_month(F.col("month_year")), "month_year")
              .when(F.col("_member_ok").isNull(), "member_id")
              .when(~_allowed(F.col("status"), DUES_STATUSES), "status")
              .when(~_allowed(F.col("payment_method"), PAYMENT_METHODS), "payment_method"))
    d = d.withColumns({
        "verified_by": F.when(F.col("_verifier_ok").isNotNull(), F.col("verified_by")),
        "quarantine": reason,
    })
    return d.select(*MONTHLY_CONTRIBUTIONS.columns, "quarantine")


def _plain_amount(raw: Column) -> Column:
    """Amount text to decimal(38,3) or NULL; only plain decimals (optional minus) parse.

    Rounding half away from zero to cents depends only on the third decimal, so
    the fraction is cut to three digits before the exact decimal cast.
    """
    t = F.regexp_replace(raw, r"^\s+|\s+$", "")
    ok = t.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    cut = F.regexp_extract(t, r"^(-?[0-9]+(\.[0-9]{1,3})?)", 1)
    return F.when(ok, cut.try_cast("decimal(38,3)"))


def type_contribution_entries(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Uploaded entries with typed values and ``reason``: the first column that fails."""
    ids = users.select(F.col("id").alias("member_id")).distinct().withColumn("_member_ok", F.lit(True))
    e = entries.join(ids, "member_id", "left")
    month = month_key("month_year")
    amount = F.round(_plain_amount(F.col("amount")), 2)
    amount_ok = amount.isNotNull() & (F.abs(amount) < F.lit(10 ** MAX_DUES_INTEGER_DIGITS))
    pdate = F.col("payment_date")
    date_ok = pdate.isNull() | (pdate.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                                & F.try_to_date(pdate, "yyyy-MM-dd").isNotNull())
    reason = (F.when(~valid_month(month), "month_year")
              .when(F.col("member_id").isNull() | F.col("_member_ok").isNull(), "member_id")
              .when(~F.coalesce(amount_ok, F.lit(False)), "amount")
              .when(~date_ok, "payment_date")
              .when(~_allowed(F.col("payment_method"), PAYMENT_METHODS), "payment_method")
              .when(~_allowed(F.col("status"), DUES_STATUSES), "status")
              .when(F.char_length(F.col("reference_number")) > MAX_REFERENCE_LENGTH, "reference_number"))
    return e.select(
        "entry_seq", "batch_id", "uploaded_at", "uploaded_by",
        month.alias("month_year"), "member_id",
        amount.try_cast("decimal(10,2)").alias("amount"),
        F.try_to_date(pdate, "yyyy-MM-dd").alias("payment_date"),
        F.coalesce(norm_enum("payment_method"), F.lit("cash")).alias("payment_method"),
        "reference_number",
        F.coalesce(norm_enum("status"), F.lit("pending")).alias("status"),
        "notes", reason.alias("reason"))


def insert_contributions(typed: DataFrame, contributions: DataFrame) -> DataFrame:
    """Accepted entries as new dues rows, with their ``entry_seq``; ids continue after the highest existing id."""
    from duesbook.operators.sequence import number_rows

    first_id = contributions.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    ok = typed.filter(F.col("reason").isNull())
    numbered = number_rows(ok, ["entry_seq"], out="id", start=first_id)
    return numbered.select(
        "id", "month_year", "member_id", "amount", "payment_date", "payment_method",
        "reference_number", "status",
        F.lit(None).cast("long").alias("verified_by"),
        F.lit(None).cast("timestamp").alias("verified_at"),
        "notes", F.col("uploaded_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"), "entry_seq")


def contribution_entry_rejects(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reason").isNotNull()).select("entry_seq", "batch_id", "reason")
