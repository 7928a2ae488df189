"""Declared schemas of the ledger tables, their column rules, and typed readers.

Every table is read with its declared ``StructType`` (never an inferred one), so a
missing column or a type drift fails fast instead of silently changing results.
The rule fields (``not_null``, ``enums``, ``lengths``, ``json``) drive the
integrity checks in :mod:`duesbook.operators.integrity`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    text: tuple[str, ...] = ()
    json: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    key: str = "id"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Allowed values of the enum columns.
PAYMENT_METHODS_EXPENSE = ("cash", "bank_transfer", "gcash", "paymaya", "other")
PAYMENT_METHODS = ("cash", "bank_transfer", "gcash", "paymaya")
EXPENSE_STATUSES = ("pending", "paid", "cancelled", "reimbursed")
PENALTY_STATUSES = ("pending", "paid", "waived", "cancelled")
DUES_STATUSES = ("pending", "paid", "partial", "overdue")
ROLES = ("admin", "member")
SETTING_TYPES = ("string", "number", "boolean", "json")
NOTIFICATION_TYPES = ("info", "warning", "error", "success")
BACKUP_TYPES = ("full", "partial")
BACKUP_STATUSES = ("success", "failed", "pending")

# Longest value a TEXT column holds, in UTF-8 bytes.
TEXT_MAX_BYTES = 65_535

USERS = TableSpec(
    "users",
    _schema(("id", L), ("username", S), ("password", S), ("full_name", S), ("email", S),
            ("phone", S), ("role", S), ("is_active", B), ("created_at", TS),
            ("updated_at", TS), ("last_login", TS)),
    not_null=("id", "username", "password", "full_name", "role", "is_active"),
    enums={"role": ROLES},
    lengths={"username": 50, "password": 255, "full_name": 100, "email": 100, "phone": 20},
    defaults={"role": "member", "is_active": True},
)

EXPENSES = TableSpec(
    "expenses",
    _schema(("id", L), ("month_year", S), ("category", S), ("description", S),
            ("amount", T.DecimalType(12, 2)), ("paid_by", S), ("payment_date", D),
            ("receipt_number", S), ("payment_method", S), ("status", S), ("notes", S),
            ("created_by", L), ("created_at", TS), ("updated_at", TS)),
    not_null=("id", "month_year", "category", "description", "amount", "payment_date"),
    enums={"payment_method": PAYMENT_METHODS_EXPENSE, "status": EXPENSE_STATUSES},
    lengths={"month_year": 7, "category": 50, "paid_by": 100, "receipt_number": 50},
    text=("description", "notes"),
    defaults={"payment_method": "cash", "status": "paid"},
)

PENALTIES = TableSpec(
    "penalties",
    _schema(("id", L), ("month_year", S), ("member_id", L), ("penalty_type", S),
            ("description", S), ("amount", T.DecimalType(10, 2)), ("status", S),
            ("due_date", D), ("paid_date", D), ("payment_method", S),
            ("reference_number", S), ("notes", S), ("created_by", L), ("created_at", TS),
            ("updated_at", TS)),
    not_null=("id", "month_year", "member_id", "penalty_type", "amount", "due_date"),
    enums={"status": PENALTY_STATUSES, "payment_method": PAYMENT_METHODS},
    lengths={"month_year": 7, "penalty_type": 50, "reference_number": 100},
    text=("description", "notes"),
    defaults={"status": "pending", "payment_method": "cash"},
)

MONTHLY_CONTRIBUTIONS = TableSpec(
    "monthly_contributions",
    _schema(("id", L), ("month_year", S), ("member_id", L), ("amount", T.DecimalType(10, 2)),
            ("payment_date", D), ("payment_method", S), ("reference_number", S),
            ("status", S), ("verified_by", L), ("verified_at", TS), ("notes", S),
            ("created_at", TS), ("updated_at", TS)),
    not_null=("id", "month_year", "member_id", "amount"),
    enums={"payment_method": PAYMENT_METHODS, "status": DUES_STATUSES},
    lengths={"month_year": 7, "reference_number": 100},
    text=("notes",),
    defaults={"payment_method": "cash", "status": "pending"},
)

AUDIT_LOGS = TableSpec(
    "audit_logs",
    _schema(("id", L), ("user_id", L), ("username", S), ("action", S), ("table_name", S),
            ("record_id", L), ("old_value", S), ("new_value", S), ("ip_address", S),
            ("user_agent", S), ("created_at", TS), ("description", S)),
    not_null=("id", "action"),
    lengths={"username": 50, "action": 100, "table_name": 50, "ip_address": 45},
    text=("user_agent", "description"),
    json=("old_value", "new_value"),
)

SYSTEM_SETTINGS = TableSpec(
    "system_settings",
    _schema(("id", L), ("setting_key", S), ("setting_value", S), ("setting_type", S),
            ("description", S), ("updated_by", L), ("updated_at", TS)),
    not_null=("id", "setting_key"),
    enums={"setting_type": SETTING_TYPES},
    lengths={"setting_key": 50},
    text=("setting_value", "description"),
    defaults={"setting_type": "string"},
)

NOTIFICATIONS = TableSpec(
    "notifications",
    _schema(("id", L), ("user_id", L), ("title", S), ("message", S), ("type", S),
            ("is_read", B), ("created_at", TS), ("read_at", TS)),
    not_null=("id", "user_id", "title", "message"),
    enums={"type": NOTIFICATION_TYPES},
    lengths={"title": 200},
    text=("message",),
    defaults={"type": "info", "is_read": False},
)

BACKUP_HISTORY = TableSpec(
    "backup_history",
    _schema(("id", L), ("filename", S), ("file_size", L), ("backup_type", S), ("status", S),
            ("notes", S), ("created_by", L), ("created_at", TS)),
    not_null=("id", "filename"),
    enums={"backup_type": BACKUP_TYPES, "status": BACKUP_STATUSES},
    lengths={"filename": 255},
    text=("notes",),
    defaults={"backup_type": "full", "status": "success"},
)

LEDGER_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (USERS, EXPENSES, PENALTIES, MONTHLY_CONTRIBUTIONS, AUDIT_LOGS, SYSTEM_SETTINGS,
              NOTIFICATIONS, BACKUP_HISTORY)
}

# Inputs that feed the jobs but are not ledger tables.
REQUESTS = TableSpec(
    "requests",
    _schema(("request_id", L), ("ts", TS), ("received_at", TS), ("method", S),
            ("query_action", S), ("body", S), ("password_hash", S), ("password_ok", B),
            ("ip_address", S), ("user_agent", S)),
    not_null=("request_id", "ts", "received_at", "method"),
    key="request_id",
)

USER_UPDATES = TableSpec(
    "user_updates",
    _schema(("change_id", L), ("user_id", L), ("changed_at", TS), ("changed_by", L),
            ("username", S), ("full_name", S), ("email", S), ("phone", S), ("role", S),
            ("is_active", B)),
    key="change_id",
)

USER_DELETIONS = TableSpec(
    "user_deletions",
    _schema(("deletion_id", L), ("user_id", L), ("requested_at", TS), ("requested_by", L)),
    key="deletion_id",
)

CONTRIBUTION_ENTRIES = TableSpec(
    "contribution_entries",
    _schema(("entry_seq", L), ("batch_id", L), ("uploaded_at", TS), ("uploaded_by", L),
            ("month_year", S), ("member_id", L), ("amount", S), ("payment_date", S),
            ("payment_method", S), ("reference_number", S), ("status", S), ("notes", S)),
    key="entry_seq",
)

ALL_TABLES: dict[str, TableSpec] = {
    **LEDGER_TABLES,
    **{s.name: s for s in (REQUESTS, USER_UPDATES, USER_DELETIONS, CONTRIBUTION_ENTRIES)},
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    spec = ALL_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], ALL_TABLES[name].schema)


def create_tables(spark: SparkSession, root: str, names=None) -> None:
    """Create each ledger table that does not exist yet, empty with its declared schema.

    Existing tables are never touched (save mode ``ignore``).
    """
    for name in names or LEDGER_TABLES:
        empty_table(spark, name).write.mode("ignore").parquet(table_path(root, name))
