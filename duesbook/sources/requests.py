"""Parsing of the raw account-request log.

Each raw row carries the request's JSON body as text.  The body is parsed once
into a VARIANT (``try_parse_json``: malformed or truncated text gives NULL), and
only string values are taken for the text fields, only integer values for
``user_id``.  A NULL, empty, truncated or non-object body behaves exactly like no
body.  Repeated deliveries of a request share ``request_id`` and are identical,
so one row per id is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.operators.prep import distinct_by

BODY_TEXT_FIELDS = ["username", "password", "confirm_password", "full_name", "email", "phone"]

PARSED_COLUMNS = [
    "request_id", "ts", "received_at", "method", "action", "body_valid", "user_id",
    "username", "password", "confirm_password", "full_name", "email", "phone",
    "password_hash", "password_ok", "ip_address", "user_agent",
]


def _field(name: str) -> Column:
    """A field of the body; where the body repeats a key, its last value."""
    return F.coalesce(F.variant_get("_v", f"$.{name}", "variant"), F.col(f"_repeated.{name}"))


def _string_field(name: str) -> Column:
    v = _field(name)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def parse_request_bodies(raw: DataFrame) -> DataFrame:
    """Typed request rows (see PARSED_COLUMNS), without removing repeated deliveries."""
    v = F.try_parse_json(F.col("body"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    # Objects that repeat a key may be refused above; they are read field by field.
    keys = F.json_object_keys("body")
    repeats = v.isNull() & (F.size(keys) > F.size(F.array_distinct(keys)))
    schema = ", ".join(f"{name} variant" for name in [*BODY_TEXT_FIELDS, "user_id", "action"])
    withv = (raw.withColumns({"_v": F.when(is_obj, v), "_repeated": F.when(repeats, F.from_json("body", schema))})
             .withColumn("body_valid", F.col("_v").isNotNull() | F.col("_repeated").isNotNull()))
    fields = {name: _string_field(name) for name in BODY_TEXT_FIELDS}
    user = _field("user_id")
    fields["user_id"] = F.when(F.schema_of_variant(user) == "BIGINT", F.variant_get(user, "$", "bigint"))
    fields["action"] = F.coalesce(_string_field("action"), F.col("query_action"), F.lit(""))
    return withv.withColumns(fields).select(*PARSED_COLUMNS)


def parse_posts(raw: DataFrame, *actions: str) -> DataFrame:
    """One typed row per distinct POST request for one of ``actions``.

    Copies of a request are identical, so the rest of the log goes before copies are looked for.
    """
    typed = parse_request_bodies(raw.filter(F.col("method") == "POST"))
    return distinct_by(typed.filter(F.col("action").isin(*actions)), "request_id")


def parse_requests(raw: DataFrame) -> DataFrame:
    """One typed row per distinct request_id."""
    return parse_request_bodies(distinct_by(raw, "request_id"))
