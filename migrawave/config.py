"""Business rules of the subscriber migration, gathered in one place.

Every code, attribute name, status, constant and expected count that the
wave jobs compare against lives here, so a migration team can retarget the
jobs (another product code, another target system) without touching the
DataFrame logic.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WaveRules:
    # Attribute names read from the product attribute table.
    subscriber_attr: str = "subscriber_id"
    provisioning_attr: str = "oss_provisioning"
    profile_attr: str = "mmo_profile"
    address_attr: str = "installation_address"

    # Product codes and statuses.
    internet_code: str = "SUBI000"
    subscription_prefix: str = "SUB"
    inactive_status: str = "inactive"
    active_status: str = "active"
    suspended_status: str = "suspended"
    # Order statuses that mean an order (or item) is no longer open.
    closed_statuses: tuple[str, ...] = ("completed", "cancelled")

    customer_role: str = "customer"
    add_action: str = "add"

    # Target-system acknowledgement statuses.
    accepted_status: str = "S"
    rejected_status: str = "E"

    # Technology by the first four characters of a profile value.
    technology_by_prefix: tuple[tuple[str, str], ...] = (("DSLA", "ADSL"), ("DSLV", "VDSL"))
    # Target account type by the first three characters of a CRM account type code.
    account_type_by_prefix: tuple[tuple[str, str], ...] = (("B2B", "Business"), ("B2C", "Residential"))

    # Constants written to the staging tables.
    service_name: str = "INTERNET_CHANNEL"
    service_type: str = "Rented Metallic"
    point_prefix: str = "CZ-"
    # The six characteristics staged per DSL line, in this order; None marks the
    # two computed from the profile (technology and tariff).
    characteristics: tuple[tuple[str, str | None], ...] = (
        ("Medium", "Metallic"),
        ("Service Provider", "TMCZ"),
        ("Channel Owner", "CETIN"),
        ("Technology Type", None),
        ("Service Model", "WS - MMO"),
        ("Class of Service", None),
    )
    technology_characteristic: str = "Technology Type"
    tariff_characteristic: str = "Class of Service"

    # Names-table account types checked by the name rules.
    business_type: str = "Business"
    residential_type: str = "Residential"

    # Rows a correctly staged subscriber has in each table of a wave.
    expected_service_rows: int = 1
    expected_attr_rows: int = 6
    expected_point_rows: int = 1
    expected_names_rows: int = 1

    # Table labels written to the error report.
    service_table_label: str = "service"
    attr_table_label: str = "service_attr"
    names_table_label: str = "customer_names"
    point_table_label: str = "service_point"

    # Whitelist and ledger flag values.
    yes: str = "Y"
    no: str = "N"
    mismatch: str = "X"

    # Acknowledged entities, as named in the target's feed.
    service_entity: str = "service"
    attr_entity: str = "service_attr"
    point_entity: str = "service_point"
    customer_entity: str = "customer"


DEFAULT_RULES = WaveRules()
