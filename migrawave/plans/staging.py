"""Staging: reshape whitelisted subscribers into the four target tables of a wave.

All four start from one base (whitelisted subscriber products joined to their
party roles) and filter it differently; the differences are deliberate and
kept. Every staged row carries the wave number. Duplicates carry meaning (the
validation counts rows per subscriber), so nothing but the customer table is
deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.functions.text import map_prefix
from migrawave.operators.relational import SINGLE_VALUE_COLUMNS, guarded_value, hashed, lookup_one, single_value_per_key, to_attributes
from migrawave.sources.tables import Sources

BASE_COLUMNS = ["ident", "subscriber_id", "prod_num", "status", "involve_role", "ref_party_ident", "ref_busn_ident"]


def staging_base(products: DataFrame, whitelist: DataFrame, src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Subscriber products whose subscriber has a 'Y' whitelist row in any wave, times their party roles.

    Repeated whitelist rows do not multiply (semi join); products without a party
    role drop out.
    """
    return with_roles(whitelisted(products, whitelist, rules), src)


def whitelisted(rows: DataFrame, whitelist: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose subscriber has a 'Y' whitelist row in any wave."""
    yes = whitelist.where(F.col("mig_status_flg") == F.lit(rules.yes)).select(F.col("subscriber_id").alias("__wl")).distinct()
    return rows.join(hashed(yes), rows["subscriber_id"] == yes["__wl"], "left_semi")


def with_roles(products: DataFrame, src: Sources) -> DataFrame:
    """Subscriber products times their party roles."""
    roles = src.scan("party_role", columns=["prod_ident", "involve_role", "ref_party_ident", "ref_busn_ident"])
    return products.join(roles, products["ident"] == roles["prod_ident"], "inner").select(*BASE_COLUMNS)


def _customer_rows(base: DataFrame, rules: WaveRules) -> DataFrame:
    return base.where(F.col("involve_role") == F.lit(rules.customer_role))


def stage_service(base: DataFrame, src: Sources, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """One service row per base row with the customer role, any product code.

    'suspended' is staged as 'active'; the description is the catalogue name of
    the product code (NULL when absent; two different names fail the job).
    """
    rows = _customer_rows(base, rules)
    catalogue = src.scan("product_spec", columns=["prod_num", "name"])
    rows = lookup_one(
        rows, catalogue, "prod_num", "prod_num", "name", "service_description", "product_spec name"
    )
    status = F.col("status")
    return rows.select(
        F.lit(rules.service_name).alias("name"),
        F.col("subscriber_id").alias("service_instance_id"),
        F.when(status == F.lit(rules.suspended_status), F.lit(rules.active_status)).otherwise(status).alias("status"),
        F.col("ref_party_ident").alias("customer_id"),
        F.col("prod_num").alias("product_code"),
        "service_description",
        F.lit(wave).cast("int").alias("mig_load_num"),
    )


def dsl_lines(base: DataFrame, dsl: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Base rows of active or suspended internet products with the customer role, joined to
    their DSL profile paths by subscriber id (one row per match)."""
    lines = _customer_rows(base, rules).where(
        (F.col("prod_num") == F.lit(rules.internet_code))
        & F.col("status").isin(rules.active_status, rules.suspended_status)
    )
    d = dsl.select(F.col("subscriber_id").alias("__dsl_sub"), "tariff", "technology")
    return lines.join(d, lines["subscriber_id"] == d["__dsl_sub"], "inner").drop("__dsl_sub")


def stage_service_attr(base: DataFrame, dsl: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Six characteristic rows per DSL line: fixed constants, the technology and the tariff."""
    lines = dsl_lines(base, dsl, rules).select(F.col("subscriber_id").alias("service_instance_id"), "tariff", "technology")
    attributes = []
    for name, constant in rules.characteristics:
        if name == rules.technology_characteristic:
            attributes.append((name, F.col("technology")))
        elif name == rules.tariff_characteristic:
            attributes.append((name, F.col("tariff")))
        else:
            attributes.append((name, F.lit(constant)))
    rows = to_attributes(lines, ["service_instance_id"], attributes)
    return rows.select("service_instance_id", "name", "value", F.lit(wave).cast("int").alias("mig_load_num"))


def sorted_attributes(rows: DataFrame) -> DataFrame:
    """Characteristic rows in write order: by subscriber, then name, ascending, NULLs last."""
    return rows.orderBy(
        F.col("mig_load_num").asc(),
        F.col("service_instance_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    )


def add_items_per_product(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """(prod_ident, add_rows): how many (add item, order header row) pairs each product has.

    Headers are first reduced to one row per ident with their copy count, so the
    item-to-header join never multiplies rows and a bulk order with a large share
    of all items is a single hot key that adaptive execution splits. Items then
    collapse to one row per product.
    """
    items = src.scan("order_item", F.col("actn") == F.lit(rules.add_action), columns=["busn_inter_ident", "prod_ident"])
    headers = src.scan("order_header", columns=["ident"]).groupBy("ident").agg(F.count(F.lit(1)).alias("copies"))
    return (
        items.join(headers, items["busn_inter_ident"] == headers["ident"], "inner")
        .groupBy("prod_ident")
        .agg(F.sum("copies").alias("add_rows"))
    )


def installation_points(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """(prod_ident, point): the prefixed installation address of each product's address rows.

    The prefix is added before any lookup, so a row with a NULL value gives the
    bare prefix while a product without a row gets NULL later.
    """
    return src.attribute(rules.address_attr).select(
        "prod_ident", F.concat(F.lit(rules.point_prefix), F.coalesce(F.col("val"), F.lit(""))).alias("point")
    )


def with_points(base: DataFrame, adds: DataFrame, points: DataFrame) -> DataFrame:
    """Base rows with their product's number of 'add' items (NULL without one) and what is needed to take its single address."""
    added = base.join(adds, base["ident"] == adds["prod_ident"], "left").drop("prod_ident")
    point = single_value_per_key(points, "prod_ident", "point")
    both = added.join(point, added["ident"] == point["__sv_key"], "left")
    return both.withColumn("address", F.struct(*SINGLE_VALUE_COLUMNS)).drop(*SINGLE_VALUE_COLUMNS)


def stage_service_point(
    base: DataFrame,
    adds: DataFrame,
    points: DataFrame,
    wave: int,
    rules: WaveRules = DEFAULT_RULES,
) -> DataFrame:
    """One service point row per customer-role base row, 'add' item and header row of its product.

    Rows are produced by repeating each base row `add_rows` times rather than
    re-joining items and headers, which keeps hot orders out of the join.
    """
    return service_points(with_points(base, adds, points), wave, rules)


def service_points(base: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """The service point rows of base rows that `with_points` has completed."""
    rows = _customer_rows(base, rules).where(F.col("add_rows").isNotNull())
    rows = rows.select("subscriber_id", "add_rows", "address.*").withColumn("point", guarded_value("installation_address"))
    rows = rows.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("add_rows").cast("int"))))
    return rows.select(
        F.col("subscriber_id").alias("service_instance_id"),
        F.col("point").alias("service_point_id"),
        F.lit(rules.service_type).alias("service_type"),
        F.col("point").alias("access_number"),
        F.lit(wave).cast("int").alias("mig_load_num"),
    )


def account_types(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Every CRM account row with its target account type (repeats kept)."""
    return src.scan("account", columns=["integration_id", "accnt_type_cd"]).withColumn(
        "account_type", map_prefix(F.col("accnt_type_cd"), rules.account_type_by_prefix)
    )


def stage_customer(
    base: DataFrame, adds: DataFrame, src: Sources, wave: int, rules: WaveRules = DEFAULT_RULES
) -> DataFrame:
    """Distinct customers (party, business number, account type) of any role on products with an
    'add' item, joined to their CRM accounts.

    Parties and accounts are each made distinct before the join, so a wholesale
    customer on millions of products is one row on each side.
    """
    with_adds = base.join(adds, base["ident"] == adds["prod_ident"], "left_semi")
    return customers(with_adds, distinct_accounts(src, rules), wave)


def distinct_accounts(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (integration_id, account_type) of the CRM accounts."""
    return account_types(src, rules).select("integration_id", "account_type").distinct()


def customers(with_adds: DataFrame, accounts: DataFrame, wave: int) -> DataFrame:
    """The customer rows of base rows whose products have an 'add' item."""
    parties = with_adds.select("ref_party_ident", "ref_busn_ident").distinct()
    return parties.join(hashed(accounts), parties["ref_party_ident"] == accounts["integration_id"], "inner").select(
        F.col("ref_party_ident").alias("customer_id"),
        F.col("ref_busn_ident").alias("customer_code"),
        "account_type",
        F.lit(wave).cast("int").alias("mig_load_num"),
    )
