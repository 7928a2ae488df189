"""Notifications that remind members of overdue dues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.functions.ledger import status_is
from duesbook.functions.text import fold
from duesbook.operators.prep import drop_copies

TITLE = "Dues reminder"


def dues_reminders(users: DataFrame, contributions: DataFrame, notifications: DataFrame) -> DataFrame:
    """(user_id, title, message) for active accounts with overdue dues and no unread reminder."""
    owed = (drop_copies(contributions.where(status_is("overdue")).select("id", F.col("member_id").alias("user_id"), "amount"))
            .groupBy("user_id").agg(F.sum("amount").alias("owed")).where("owed > 0"))
    waiting = notifications.where((fold(F.col("title")) == fold(F.lit(TITLE))) & ~F.coalesce("is_read", F.lit(False)))
    active = users.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    message = F.concat(F.lit("Your dues of "), F.col("owed").cast("decimal(38,2)").cast("string"),
                       F.lit(" are overdue. Please settle them soon."))
    return (owed.join(active, "user_id", "left_semi").join(waiting.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.lit(TITLE).alias("title"), message.alias("message")))
