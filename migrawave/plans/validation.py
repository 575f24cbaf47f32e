"""Validation of a staged wave: names sync, missing-field report, subscriber-to-customer map,
whitelist snapshot and row-count reconciliation.

Validation is advisory: it writes reports and a check table, and changes
neither the whitelist nor the ledger.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.functions.text import concat_text, label_if
from migrawave.operators.mutations import merge_insert_rows, update_from, update_where_in
from migrawave.operators.quality import counted, reconcile_counts, violations
from migrawave.operators.relational import hashed
from migrawave.sources.tables import Sources

FLAG = "mig_status_flg"


def new_customer_names(names: DataFrame, remote: DataFrame, wave: int) -> DataFrame:
    """Remote names rows to insert: every remote row, whatever its own wave, whose customer
    has no local row of this wave (insert-only merge on customer and wave)."""
    this_wave = names.where(F.col("mig_load_num") == F.lit(wave))
    return merge_insert_rows(this_wave, remote, [("customer_id", F.col("customer_id"))])


def _this_wave(df: DataFrame, wave: int) -> DataFrame:
    return df.where(F.col("mig_load_num") == F.lit(wave))


def rule_service_required(service: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Service rows of the wave lacking status or customer."""
    status_missing = F.col("status").isNull()
    customer_missing = F.col("customer_id").isNull()
    return violations(
        _this_wave(service, wave),
        F.col("service_instance_id"),
        rules.service_table_label,
        status_missing | customer_missing,
        [(status_missing, "status, "), (customer_missing, "customer_id, ")],
        wave,
    )


def rule_attr_required(service_attr: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Technology characteristics of the wave with a missing value.

    The row filter admits only technology rows, so the tariff label can never
    apply; it is kept so that the rule reports exactly what the filter admits.
    """
    name, value = F.col("name"), F.col("value")
    tech = name == F.lit(rules.technology_characteristic)
    tariff = name == F.lit(rules.tariff_characteristic)
    return violations(
        _this_wave(service_attr, wave),
        F.col("service_instance_id"),
        rules.attr_table_label,
        tech & (value.isNull() | tariff),
        [(tech & value.isNull(), f"{rules.technology_characteristic}, "), (tariff & value.isNull(), f"{rules.tariff_characteristic}, ")],
        wave,
    )


def _lacking(names: DataFrame, wave: int, account_type: str, missing: list[str], labels: list[tuple[str, str]]) -> DataFrame:
    """Distinct (customer_id, failed_columns) of the wave's names rows of an account type that lack any of
    `missing`. Each (field, label) pair adds its label when that field is missing."""
    lacking = reduce(or_, (F.col(c).isNull() for c in missing))
    failed = concat_text(*[label_if(F.col(c).isNull(), label) for c, label in labels])
    rows = _this_wave(names, wave).where((F.col("account_type") == F.lit(account_type)) & lacking)
    return rows.select("customer_id", failed.alias("failed_columns")).distinct()


def _business_lacking(names: DataFrame, wave: int, rules: WaveRules) -> DataFrame:
    return _lacking(names, wave, rules.business_type, ["first_name", "family_name", "name"], [("name", "NAME, ")])


def _residential_lacking(names: DataFrame, wave: int, rules: WaveRules) -> DataFrame:
    labels = [("first_name", "FIRST_NAME, "), ("family_name", "FAMILY_NAME, ")]
    return _lacking(names, wave, rules.residential_type, ["first_name", "family_name"], labels)


def _reported_to_services(lacking: DataFrame, service: DataFrame, wave: int, rules: WaveRules) -> DataFrame:
    """Incomplete names, reported once for each subscriber that has a service row of the customer in any wave.

    Names come reduced to a handful of rows for each customer, so a wholesale customer
    with millions of services multiplies little.
    """
    s = service.select(F.col("customer_id").alias("__svc_customer"), "service_instance_id")
    joined = s.join(hashed(lacking), lacking["customer_id"] == s["__svc_customer"], "inner")
    return joined.select(
        F.col("service_instance_id").alias("subscriber_id"),
        F.lit(rules.names_table_label).alias("table_name"),
        "failed_columns",
        F.lit(wave).cast("int").alias("mig_wave"),
    ).distinct()


def rule_business_name(names: DataFrame, service: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Business customers of the wave lacking a first, family or company name.

    Only the company name is labelled: a business lacking only a personal name is
    reported with a NULL list.
    """
    return _reported_to_services(_business_lacking(names, wave, rules), service, wave, rules)


def rule_residential_name(
    names: DataFrame, service: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES
) -> DataFrame:
    """Residential customers of the wave lacking a first or family name."""
    return _reported_to_services(_residential_lacking(names, wave, rules), service, wave, rules)


def rule_names(names: DataFrame, service: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """What `rule_business_name` and `rule_residential_name` report, from one join with the services."""
    lacking = _business_lacking(names, wave, rules).unionByName(_residential_lacking(names, wave, rules)).distinct()
    return _reported_to_services(lacking, service, wave, rules)


def rule_point_placeholder(service_point: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Service points of the wave whose id or access number is the bare prefix."""
    pid = F.col("service_point_id") == F.lit(rules.point_prefix)
    acc = F.col("access_number") == F.lit(rules.point_prefix)
    return violations(
        _this_wave(service_point, wave),
        F.col("service_instance_id"),
        rules.point_table_label,
        pid | acc,
        [(pid, "service_point_id, "), (acc, "access_number, ")],
        wave,
    )


def rule_point_required(service_point: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Service points of the wave with a missing id or access number."""
    pid = F.col("service_point_id").isNull()
    acc = F.col("access_number").isNull()
    return violations(
        _this_wave(service_point, wave),
        F.col("service_instance_id"),
        rules.point_table_label,
        pid | acc,
        [(pid, "service_point_id, "), (acc, "access_number, ")],
        wave,
    )


def error_report(
    service: DataFrame,
    service_attr: DataFrame,
    service_point: DataFrame,
    names: DataFrame,
    wave: int,
    rules: WaveRules = DEFAULT_RULES,
) -> DataFrame:
    """Distinct union of the six rules (NULLs compare equal)."""
    parts = [
        rule_service_required(service, wave, rules),
        rule_attr_required(service_attr, wave, rules),
        rule_names(names, service, wave, rules),
        rule_point_placeholder(service_point, wave, rules),
        rule_point_required(service_point, wave, rules),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def snapshot_whitelist(whitelist: DataFrame, wave: int) -> DataFrame:
    """The wave's whitelist rows, both flags, as check rows with no customer yet."""
    return _this_wave(whitelist, wave).select(
        "subscriber_id", "sub_type", FLAG, "mig_load_num", F.lit(None).cast("string").alias("customer_id")
    )


def subscriber_customer_map(src: Sources, whitelist: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (subscriber, customer) through active subscription products with a customer role.

    Whitelist rows of any flag or wave count; subscribers without such a product
    get no row. There is no provisioning-marker test here.
    """
    return of_whitelisted(subscription_customers(src, rules), whitelist)


def of_whitelisted(customers: DataFrame, whitelist: DataFrame) -> DataFrame:
    """The (subscriber, customer) rows of subscribers on the whitelist, whatever their flag."""
    wl = whitelist.select(F.col("subscriber_id").alias("__wl")).distinct()
    return customers.join(hashed(wl), customers["subscriber_id"] == wl["__wl"], "left_semi")


def subscription_customers(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (subscriber, customer) of all active subscription products with a customer role."""
    products = src.scan(
        "product",
        (F.col("status") == F.lit(rules.active_status)) & F.col("prod_num").startswith(rules.subscription_prefix),
        columns=["ident"],
    )
    subs = src.attribute(rules.subscriber_attr)
    roles = src.scan(
        "party_role", F.col("involve_role") == F.lit(rules.customer_role), columns=["prod_ident", "ref_party_ident"]
    ).select(F.col("prod_ident").alias("__role_prod"), "ref_party_ident")
    mapped = products.join(subs, products["ident"] == subs["prod_ident"], "inner")
    mapped = mapped.join(roles, mapped["ident"] == roles["__role_prod"], "inner")
    return mapped.select(F.col("val").alias("subscriber_id"), F.col("ref_party_ident").alias("customer_id")).distinct()


def attach_customer(check: DataFrame, surrogate: DataFrame) -> DataFrame:
    """Fill each check row's customer from the map; NULL when unmapped, failure on two customers."""
    return update_from(
        check, surrogate, "subscriber_id", "subscriber_id", "customer_id", "customer_id", "subscriber to customer map"
    )


def names_per_subscriber(names: DataFrame, surrogate: DataFrame, wave: int) -> DataFrame:
    """(subscriber_id, rows): names rows of the wave reaching each subscriber through the map.

    Names are counted per customer before the join, so the join carries one row
    per (subscriber, customer) pair whatever the number of names rows.
    """
    per_customer = _this_wave(names, wave).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    per_customer = per_customer.select(F.col("customer_id").alias("__n_customer"), "rows")
    return surrogate.join(hashed(per_customer), surrogate["customer_id"] == per_customer["__n_customer"], "inner").select(
        "subscriber_id", "rows"
    )


def staged_row_counts(
    service: DataFrame,
    service_attr: DataFrame,
    service_point: DataFrame,
    names: DataFrame,
    surrogate: DataFrame,
    wave: int,
) -> DataFrame:
    """Per subscriber present in all four, the wave's service, attribute, point and names rows."""
    parts = [
        ("service_rows", counted(_this_wave(service, wave), F.col("service_instance_id"))),
        ("service_attr_rows", counted(_this_wave(service_attr, wave), F.col("service_instance_id"))),
        ("service_point_rows", counted(_this_wave(service_point, wave), F.col("service_instance_id"))),
        ("names_rows", names_per_subscriber(names, surrogate, wave)),
    ]
    return reconcile_counts(parts)


def flag_count_mismatch(check: DataFrame, counts: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """'X' on check rows whose subscriber's counts differ from one service, six attributes,
    one point and one names row. Subscribers absent from any count are never marked."""
    wrong = counts.where(
        (F.col("service_rows") != rules.expected_service_rows)
        | (F.col("service_attr_rows") != rules.expected_attr_rows)
        | (F.col("service_point_rows") != rules.expected_point_rows)
        | (F.col("names_rows") != rules.expected_names_rows)
    )
    return update_where_in(check, "subscriber_id", wrong, "subscriber_id", {FLAG: F.lit(rules.mismatch)}, many=True)
