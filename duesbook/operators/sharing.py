"""A copy of the ledger that names nobody, for testing and analysis.

Names and contact details are replaced by keyed hashes: values that match in the ledger match
in the copy, across tables too, and without the secret no replacement can be computed or
checked against a guess.  Every row is rewritten on its own, so nothing is shuffled, and
columns that are left out are not even read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.text import folded_text, is_json
from duesbook.sources.tables import LEDGER_TABLES

SHARED_TABLES = ("users", "monthly_contributions", "penalties", "expenses", "audit_logs", "notifications")

# Columns that hold secrets, addresses or free text.
LEFT_OUT = {
    "users": ("password",),
    "monthly_contributions": ("reference_number", "notes"),
    "penalties": ("description", "reference_number", "notes"),
    "expenses": ("description", "paid_by", "receipt_number", "notes"),
    "audit_logs": ("ip_address", "user_agent", "description"),
    "notifications": ("message",),
}

# Columns whose values are replaced, with the kind of value.
REPLACED = {"users": ("username", "full_name", "email", "phone"), "audit_logs": ("username",)}

# A username member of a JSON object: the part before its value, then a text or a number.
JSON_USERNAME = r'("username"\s*:\s*)(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[-+.0-9eE]+)'


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text, in lower-case hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def replacement(value: Column, kind: str, secret: str) -> Column:
    """What stands for a value of ``kind`` in the copy; NULL and blank texts stay."""
    digest = keyed_hash(F.concat(F.lit(f"{kind}:"), folded_text(value)), secret)
    name = F.substring(digest, 1, 32)
    shown = {"username": F.concat(F.lit("user_"), name), "full_name": F.concat(F.lit("Member "), name),
             "email": F.concat(name, F.lit("@example.invalid")),
             # 64 bits as digits: what fits the column and still reads as a number.
             "phone": F.lpad(F.conv(F.substring(digest, 1, 16), 16, 10), 20, "0")}[kind]
    return F.when(F.trim(value) == "", value).when(value.isNotNull(), shown)


def _renamed_snapshot(c: str, secret: str) -> Column:
    """A JSON snapshot of an account with its username replaced and all else as stored.

    A text that is not JSON is left out, since a name could stand anywhere in it.
    """
    name = replacement(F.get_json_object(c, "$.username"), "username", secret)
    renamed = F.regexp_replace(F.col(c), F.lit(JSON_USERNAME), F.concat(F.lit('$1"'), name, F.lit('"')))
    return F.when(is_json(F.col(c)), F.when(name.isNull(), F.col(c)).otherwise(renamed))


def shared_copy(df: DataFrame, table: str, secret: str) -> DataFrame:
    """All rows of a ledger table without anyone's name, contact details or free text."""
    spec = LEDGER_TABLES[table]
    new = {c: F.lit("" if c in spec.not_null else None).cast("string") for c in LEFT_OUT[table]}
    new |= {c: replacement(F.col(c), c, secret) for c in REPLACED.get(table, ())}
    new |= {c: _renamed_snapshot(c, secret) for c in spec.json}
    return df.withColumns(new)
