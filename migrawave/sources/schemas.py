"""Declared schemas of the source extracts and of the migration state tables.

Every column is nullable; the extracts promise only a few non-null keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
L = LongType()
I = IntegerType()
TS = TimestampNTZType()

# Source extracts.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "product": _schema(("ident", L), ("parent_ident", L), ("prod_num", S), ("status", S)),
    "product_attr": _schema(("prod_ident", L), ("prod_spec_char_ident", S), ("val", S)),
    "party_role": _schema(
        ("prod_ident", L), ("involve_role", S), ("ref_party_ident", S), ("ref_busn_ident", S)
    ),
    "product_spec": _schema(("prod_num", S), ("name", S)),
    "open_order": _schema(("ident", L), ("inter_status", S)),
    "open_order_item": _schema(("busn_inter_ident", L), ("prod_ident", L), ("inter_status", S)),
    "open_product_attr": _schema(("prod_ident", L), ("prod_spec_char_ident", S), ("val", S)),
    "order_header": _schema(("ident", L), ("inter_date_compl", TS)),
    "order_item": _schema(("ident", L), ("busn_inter_ident", L), ("prod_ident", L), ("actn", S)),
    "account": _schema(("integration_id", S), ("accnt_type_cd", S), ("accnt_name", S)),
    "remote_names": _schema(
        ("customer_id", S),
        ("first_name", S),
        ("family_name", S),
        ("account_type", S),
        ("customer_code", S),
        ("mig_status_flg", S),
        ("mig_load_num", I),
        ("created", TS),
        ("name", S),
    ),
    "target_ack": _schema(
        ("entity", S), ("instance_id", S), ("mig_load_num", I), ("mig_status_flg", S), ("received", TS)
    ),
}

# Migration state.
WHITELIST = _schema(("subscriber_id", S), ("sub_type", S), ("mig_status_flg", S), ("mig_load_num", I))
PROGRESS = _schema(
    ("subscriber_id", S),
    ("service_flg", S),
    ("service_attr_flg", S),
    ("service_point_flg", S),
    ("customer_flg", S),
    ("customer_id", S),
)
SERVICE = _schema(
    ("name", S),
    ("service_instance_id", S),
    ("status", S),
    ("customer_id", S),
    ("product_code", S),
    ("service_description", S),
    ("mig_load_num", I),
)
SERVICE_ATTR = _schema(("service_instance_id", S), ("name", S), ("value", S), ("mig_load_num", I))
SERVICE_POINT = _schema(
    ("service_instance_id", S),
    ("service_point_id", S),
    ("service_type", S),
    ("access_number", S),
    ("mig_load_num", I),
)
CUSTOMER_STAGE = _schema(("customer_id", S), ("customer_code", S), ("account_type", S), ("mig_load_num", I))
CUSTOMER_NAMES = SOURCE_SCHEMAS["remote_names"]
ERRORS = _schema(("subscriber_id", S), ("table_name", S), ("failed_columns", S), ("mig_wave", I))
WHITELIST_CHECK = _schema(
    ("subscriber_id", S), ("sub_type", S), ("mig_status_flg", S), ("mig_load_num", I), ("customer_id", S)
)
SURROGATE = _schema(("subscriber_id", S), ("customer_id", S))

STATE_SCHEMAS: dict[str, StructType] = {
    "whitelist": WHITELIST,
    "progress": PROGRESS,
    "service": SERVICE,
    "service_attr": SERVICE_ATTR,
    "service_point": SERVICE_POINT,
    "customer_stage": CUSTOMER_STAGE,
    "customer_names": CUSTOMER_NAMES,
    "errors": ERRORS,
    "whitelist_check": WHITELIST_CHECK,
    "surrogate": SURROGATE,
}

# What a delivered wave hands to the target, and what it holds back with the reasons.
STAGED_TABLES = ("service", "service_attr", "service_point", "customer_stage")
STATE_SCHEMAS |= {f"load_{table}": STATE_SCHEMAS[table] for table in STAGED_TABLES}
STATE_SCHEMAS |= {
    f"quarantine_{table}": StructType([*STATE_SCHEMAS[table].fields, StructField("reasons", ArrayType(S), True)]) for table in STAGED_TABLES
}

# State tables stored partitioned by wave, so a wave's rows are read by partition pruning.
WAVE_PARTITIONED = frozenset({"customer_names", *(f"{prefix}{table}" for prefix in ("", "load_", "quarantine_") for table in STAGED_TABLES)})

# Tables whose replaced versions are still read: the error reports of earlier waves.
WITH_HISTORY = frozenset({"errors"})
