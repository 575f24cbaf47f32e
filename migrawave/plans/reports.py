"""Reports over the migration data: blockers, data-quality profiles, acknowledgement
analytics and wave totals.

All are aggregations planned by Catalyst with partial (map-side)
aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.plans.staging import dsl_lines
from migrawave.sources.tables import Sources


def _is_open(c):
    return c.isNotNull() & ~c.isin(*DEFAULT_RULES.closed_statuses)


def open_order_blockers(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Per blocked subscriber, the open items and headers behind the block, with their row counts."""
    items = src.scan("open_order_item", columns=["busn_inter_ident", "prod_ident", "inter_status"]).select(
        "busn_inter_ident", F.col("prod_ident").alias("__item_prod"), F.col("inter_status").alias("item_status")
    )
    headers = src.scan("open_order", columns=["ident", "inter_status"]).select(
        F.col("ident").alias("order_ident"), F.col("inter_status").alias("header_status")
    )
    subs = src.attribute(rules.subscriber_attr, table="open_product_attr").where(F.col("val").isNotNull())
    joined = items.join(headers, items["busn_inter_ident"] == headers["order_ident"], "inner")
    joined = joined.join(subs, joined["__item_prod"] == subs["prod_ident"], "inner")
    item_open = _is_open(F.col("item_status"))
    header_open = _is_open(F.col("header_status"))
    return (
        joined.where(item_open | header_open)
        .groupBy(F.col("val").alias("subscriber_id"), "order_ident", "item_status", "header_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "subscriber_id",
            "order_ident",
            "item_status",
            "header_status",
            item_open.alias("item_open"),
            header_open.alias("header_open"),
            "rows",
        )
    )


def order_actions_per_product(src: Sources) -> DataFrame:
    """Order items per (product, action), once per matching order header row.

    Items and headers are each reduced before the join (items per header,
    product and action; headers to their copy count), so the join carries no
    duplicate rows and the bulk order is one hot key for adaptive splitting.
    """
    items = (
        src.scan("order_item", columns=["busn_inter_ident", "prod_ident", "actn"])
        .groupBy("busn_inter_ident", "prod_ident", "actn")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    headers = src.scan("order_header", columns=["ident"]).groupBy("ident").agg(F.count(F.lit(1)).alias("copies"))
    return (
        items.join(headers, items["busn_inter_ident"] == headers["ident"], "inner")
        .groupBy("prod_ident", "actn")
        .agg(F.sum(F.col("n") * F.col("copies")).alias("item_rows"))
    )


def duplicate_subscriber_ids(products: DataFrame) -> DataFrame:
    """Subscriber ids on more than one subscriber-product row (exact text), with their product codes."""
    return (
        products.where(F.col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(
            F.count(F.lit(1)).alias("product_rows"),
            F.count_distinct("ident").alias("distinct_products"),
            F.array_sort(F.collect_set("prod_num")).alias("product_codes"),
        )
        .where(F.col("product_rows") > 1)
    )


WIDE_ATTRIBUTES = ("subscriber_id", "oss_provisioning", "installation_address", "mmo_profile")


def subscriber_attribute_wide(src: Sources, names: tuple[str, ...] = WIDE_ATTRIBUTES) -> DataFrame:
    """One row per product ident with selected attributes as columns.

    Each column holds the smallest non-NULL value of that name (code point
    order) and `<name>_rows` counts all rows of that name, repeats and NULLs
    included. One aggregation over the attribute rows, then one join.
    """
    name = F.col("prod_spec_char_ident")
    attrs = src.scan("product_attr", name.isin(*names), columns=["prod_ident", "prod_spec_char_ident", "val"])
    aggs = []
    for n in names:
        aggs.append(F.min(F.when(name == n, F.col("val"))).alias(n))
        aggs.append(F.count_if(name == n).alias(f"{n}_rows"))
    per_product = attrs.groupBy("prod_ident").agg(*aggs)
    idents = src.scan("product", columns=["ident"]).distinct()
    wide = idents.join(per_product, idents["ident"] == per_product["prod_ident"], "left")
    return wide.select(
        "ident",
        *[F.col(n) for n in names],
        *[F.coalesce(F.col(f"{n}_rows"), F.lit(0)).cast("bigint").alias(f"{n}_rows") for n in names],
    )


def _distinct_with_null(c) -> F.Column:
    """Distinct values of a column, NULL counted as one more value."""
    return F.count_distinct(c) + F.max(c.isNull()).cast("bigint")


def source_guard_check(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Keys whose lookups would fail a wave: several addresses on a product, several customers
    on a subscriber, several catalogue names on a product code."""
    addresses = (
        src.attribute(rules.address_attr)
        .groupBy("prod_ident")
        .agg(_distinct_with_null(F.col("val")).alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .select(F.lit("address").alias("check_name"), F.col("prod_ident").cast("string").alias("key_value"), "distinct_values")
    )
    products = src.scan(
        "product",
        (F.col("status") == F.lit(rules.active_status)) & F.col("prod_num").startswith(rules.subscription_prefix),
        columns=["ident"],
    )
    subs = src.attribute(rules.subscriber_attr).where(F.col("val").isNotNull())
    roles = src.scan(
        "party_role", F.col("involve_role") == F.lit(rules.customer_role), columns=["prod_ident", "ref_party_ident"]
    ).select(F.col("prod_ident").alias("__role_prod"), "ref_party_ident")
    mapped = products.join(subs, products["ident"] == subs["prod_ident"], "inner")
    mapped = mapped.join(roles, mapped["ident"] == roles["__role_prod"], "inner")
    # Distinct (subscriber, party) first, so a wholesale party is reduced before the per-subscriber count.
    customers = (
        mapped.select(F.col("val").alias("subscriber_id"), "ref_party_ident")
        .distinct()
        .groupBy("subscriber_id")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .select(F.lit("customer").alias("check_name"), F.col("subscriber_id").alias("key_value"), "distinct_values")
    )
    catalogue = (
        src.table("product_spec")
        .groupBy("prod_num")
        .agg(_distinct_with_null(F.col("name")).alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .select(F.lit("catalogue").alias("check_name"), F.col("prod_num").alias("key_value"), "distinct_values")
    )
    return addresses.unionByName(customers).unionByName(catalogue)


def exclusion_reasons(src: Sources, whitelist: DataFrame, blocked: Mapping[str, DataFrame], rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """For every internet subscriber: whitelisted with 'Y', and the sorted list of reasons it is not.

    `blocked` has the subscribers of each reason that is decided elsewhere, by its name.
    """
    status = F.col("status")
    internet = src.scan("product", F.col("prod_num") == F.lit(rules.internet_code), columns=["ident", "status"])
    provisioned = (
        src.attribute(rules.provisioning_attr).select(F.col("prod_ident").alias("__prov")).distinct()
        .withColumn("__has_prov", F.lit(True))
    )
    subs = src.attribute(rules.subscriber_attr).where(F.col("val").isNotNull())
    rows = internet.join(subs, internet["ident"] == subs["prod_ident"], "inner")
    rows = rows.join(provisioned, rows["ident"] == provisioned["__prov"], "left")
    per_sub = rows.groupBy(F.col("val").alias("subscriber_id")).agg(
        F.max(status.isNull() | (status == F.lit(rules.inactive_status))).alias("bad_status"),
        F.max(F.col("__has_prov").isNotNull()).alias("provisioned"),
    )

    def marker(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("subscriber_id").alias(f"__{name}")).where(F.col(f"__{name}").isNotNull()).distinct()

    sets = {name: marker(subscribers, name) for name, subscribers in blocked.items()}
    sets["yes"] = marker(whitelist.where(F.col("mig_status_flg") == F.lit(rules.yes)), "yes")
    out = per_sub
    for name, keys in sets.items():
        out = out.join(keys, out["subscriber_id"] == keys[f"__{name}"], "left")
    reasons = F.array(
        F.when(F.col("bad_status"), F.lit("status")),
        F.when(F.col("provisioned"), F.lit("oss_provisioning")),
        *[F.when(F.col(f"__{n}").isNotNull(), F.lit(n)) for n in blocked],
    )
    return out.select(
        "subscriber_id",
        F.col("__yes").isNotNull().alias("eligible"),
        F.array_sort(F.array_compact(reasons)).alias("reasons"),
    )


def dsl_technology_mix(base: DataFrame, dsl: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Staged DSL lines per (technology, tariff): distinct subscribers and joined rows."""
    return dsl_lines(base, dsl, rules).groupBy("technology", "tariff").agg(
        F.count_distinct("subscriber_id").alias("subscribers"), F.count(F.lit(1)).alias("rows")
    )


def error_summary_by_rule(errors: DataFrame) -> DataFrame:
    """Subscribers and rows per (reported table, failed-column list)."""
    return errors.groupBy("table_name", "failed_columns").agg(
        F.count_distinct("subscriber_id").alias("subscribers"), F.count(F.lit(1)).alias("error_rows")
    )


def ack_reconciliation(
    service: DataFrame,
    service_attr: DataFrame,
    service_point: DataFrame,
    customers: DataFrame,
    acks: DataFrame,
    wave: int,
    rules: WaveRules = DEFAULT_RULES,
) -> DataFrame:
    """Instances of the wave whose staged and acknowledged row counts differ, or that were not accepted.

    Staged rows and acknowledgements are counted per (entity, instance) and
    brought together by one union and one aggregation (NULL instances form one
    group), not by an outer join per entity.
    """
    this_wave = F.col("mig_load_num") == F.lit(wave)

    def staged(df: DataFrame, entity: str, key: str) -> DataFrame:
        return df.where(this_wave).select(
            F.lit(entity).alias("entity"),
            F.col(key).alias("instance_id"),
            F.lit(1).cast("bigint").alias("staged"),
            F.lit(0).cast("bigint").alias("acked"),
            F.lit(False).alias("ok"),
        )

    acked = acks.where(this_wave).select(
        "entity",
        "instance_id",
        F.lit(0).cast("bigint").alias("staged"),
        F.lit(1).cast("bigint").alias("acked"),
        (F.col("mig_status_flg") == F.lit(rules.accepted_status)).alias("ok"),
    )
    rows = (
        staged(service, rules.service_entity, "service_instance_id")
        .unionByName(staged(service_attr, rules.attr_entity, "service_instance_id"))
        .unionByName(staged(service_point, rules.point_entity, "service_instance_id"))
        .unionByName(staged(customers, rules.customer_entity, "customer_id"))
        .unionByName(acked)
    )
    out = rows.groupBy("entity", "instance_id").agg(
        F.sum("staged").alias("staged_rows"),
        F.sum("acked").alias("ack_rows"),
        F.coalesce(F.bool_or("ok"), F.lit(False)).alias("accepted"),
    )
    return out.where((F.col("staged_rows") != F.col("ack_rows")) | ~F.col("accepted"))


def wave_summary(
    waves: DataFrame,
    whitelist: DataFrame,
    service: DataFrame,
    service_attr: DataFrame,
    service_point: DataFrame,
    customers: DataFrame,
    acks: DataFrame,
    rules: WaveRules = DEFAULT_RULES,
) -> DataFrame:
    """Per wave: whitelist rows (all and 'Y'), staged rows per table, and accepted services.

    `waves` lists the waves to report (column mig_load_num); waves without rows report zeros.
    """

    totals = ["whitelist_rows", "whitelisted_y", "service_rows", "service_attr_rows", "service_point_rows", "customer_rows", "accepted_services"]

    def tagged(df: DataFrame, **counted) -> DataFrame:
        """The wave of every row, with 1 or 0 for each total that the row counts towards."""
        return df.select("mig_load_num", *[counted.get(t, F.lit(0)).cast("bigint").alias(t) for t in totals])

    accepted = acks.where((F.col("entity") == F.lit(rules.service_entity)) & (F.col("mig_status_flg") == F.lit(rules.accepted_status)))
    accepted = accepted.where(F.col("instance_id").isNotNull()).select("mig_load_num", "instance_id").distinct()
    one, yes = F.lit(1), F.coalesce((F.col("mig_status_flg") == F.lit(rules.yes)).cast("int"), F.lit(0))
    rows = tagged(whitelist, whitelist_rows=one, whitelisted_y=yes)
    for df, total in ((service, "service_rows"), (service_attr, "service_attr_rows"), (service_point, "service_point_rows"), (customers, "customer_rows"), (accepted, "accepted_services")):
        rows = rows.unionByName(tagged(df, **{total: one}))
    sums = rows.groupBy("mig_load_num").agg(*[F.sum(t).alias(t) for t in totals])
    out = waves.select(F.col("mig_load_num").cast("int").alias("mig_load_num")).join(sums, "mig_load_num", "left")
    return out.select("mig_load_num", *[F.coalesce(F.col(t), F.lit(0)).alias(t) for t in totals])


def _first_arrivals(acks: DataFrame) -> DataFrame:
    """One row with a map from each wave to the arrival of its first acknowledgement."""
    firsts = acks.where(F.col("mig_load_num").isNotNull() & F.col("received").isNotNull()).groupBy("mig_load_num").agg(F.min("received").alias("first"))
    return firsts.agg(F.map_from_entries(F.collect_list(F.struct("mig_load_num", "first"))).alias("__first"))


def subscriber_migration_status(progress: DataFrame, whitelist: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """One row per ledger subscriber: flags over its ledger rows, customer, full migration and
    the last wave that whitelisted it with 'Y'."""
    yes = F.lit(rules.yes)
    flags = ("service_flg", "service_attr_flg", "service_point_flg", "customer_flg")
    all_yes = None
    for f in flags:
        c = F.col(f) == yes
        all_yes = c if all_yes is None else all_yes & c
    per_sub = (
        progress.where(F.col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(
            F.count(F.lit(1)).alias("ledger_rows"),
            *[F.max(F.col(f) == yes).alias(f"__{f}") for f in flags],
            F.min("customer_id").alias("customer_id"),
            F.coalesce(F.bool_or(all_yes), F.lit(False)).alias("fully_migrated"),
        )
    )
    last_y = (
        whitelist.where(F.col("mig_status_flg") == yes)
        .groupBy(F.col("subscriber_id").alias("__wl_sub"))
        .agg(F.max("mig_load_num").alias("last_y_wave"))
    )
    out = per_sub.join(last_y, per_sub["subscriber_id"] == last_y["__wl_sub"], "left")
    return out.select(
        "subscriber_id",
        "ledger_rows",
        *[F.when(F.col(f"__{f}"), yes).otherwise(F.lit(rules.no)).alias(f) for f in flags],
        "customer_id",
        "fully_migrated",
        "last_y_wave",
    )


# Target-feed analytics ---------------------------------------------------------------


def ack_arrival_by_wave(acks: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Per (wave, entity): rows, accepted and rejected rows, first and last arrival."""
    s = F.col("mig_status_flg")
    return acks.groupBy("mig_load_num", "entity").agg(
        F.count(F.lit(1)).alias("ack_rows"),
        F.count_if(s == F.lit(rules.accepted_status)).alias("accepted_rows"),
        F.count_if(s == F.lit(rules.rejected_status)).alias("rejected_rows"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
    )


def late_acknowledgements(acks: DataFrame) -> DataFrame:
    """Acknowledgement rows of wave W received after the first acknowledgement of wave W+1."""
    dated = acks.join(F.broadcast(_first_arrivals(acks)))
    return dated.where(F.col("received") > F.try_element_at("__first", F.col("mig_load_num") + 1)).select(*acks.columns)


def rejected_then_accepted(acks: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Instances rejected ('E') in one wave and accepted ('S') in a later one.

    The earliest rejection wave is the answer whenever any rejection is followed
    by an acceptance, so one aggregation finds it and a second finds the first
    acceptance after it.
    """
    keyed = acks.where(F.col("entity").isNotNull() & F.col("instance_id").isNotNull())
    first_rejected = (
        keyed.where(F.col("mig_status_flg") == F.lit(rules.rejected_status))
        .groupBy("entity", "instance_id")
        .agg(F.min("mig_load_num").alias("first_rejected_wave"))
    )
    accepted = keyed.where(F.col("mig_status_flg") == F.lit(rules.accepted_status)).select(
        F.col("entity").alias("__e"), F.col("instance_id").alias("__i"), F.col("mig_load_num").alias("__w")
    )
    joined = first_rejected.join(
        accepted,
        (first_rejected["entity"] == accepted["__e"])
        & (first_rejected["instance_id"] == accepted["__i"])
        & (accepted["__w"] > first_rejected["first_rejected_wave"]),
        "inner",
    )
    return joined.groupBy("entity", "instance_id", "first_rejected_wave").agg(F.min("__w").alias("accepted_wave"))


def names_completeness(names: DataFrame) -> DataFrame:
    """Per (wave, account type): rows, and rows lacking first, family or company name."""
    return names.groupBy("mig_load_num", "account_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("first_name").isNull()).alias("missing_first"),
        F.count_if(F.col("family_name").isNull()).alias("missing_family"),
        F.count_if(F.col("name").isNull()).alias("missing_name"),
    )


def repeated_names_rows(names: DataFrame) -> DataFrame:
    """Customers with more than one names row in a wave, with the number of distinct full rows."""
    keyed = names.where(F.col("customer_id").isNotNull())
    per_row = keyed.groupBy(*names.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_row.groupBy("customer_id", "mig_load_num")
        .agg(F.sum("__copies").alias("names_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("names_rows") > 1)
    )


# Approximate sizing ---------------------------------------------------------------------


def approx_distinct_subscribers_by_status(src: Sources, rules: WaveRules = DEFAULT_RULES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscriber ids per product status (HyperLogLog++, mergeable per partition)."""
    products = src.scan("product", columns=["ident", "status"])
    subs = src.attribute(rules.subscriber_attr)
    return (
        products.join(subs, products["ident"] == subs["prod_ident"], "inner")
        .groupBy("status")
        .agg(F.approx_count_distinct("val", rsd).cast("double").alias("subscribers"))
    )


def approx_profile_heavy_hitters(src: Sources, rules: WaveRules = DEFAULT_RULES, share: float = 0.02) -> DataFrame:
    """Profile values making up at least `share` of all profile rows (NULL is one value).

    Counted exactly with one partial aggregation per value; the total is a
    scalar subquery, so nothing is collected to the driver.
    """
    profiles = src.attribute(rules.profile_attr)
    total = profiles.select(F.count(F.lit(1))).scalar()
    counts = profiles.groupBy(F.col("val").alias("value")).agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def approx_ack_latency_quantiles(acks: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90 and p99 of hours from the first arrival of a wave to each arrival, per entity."""
    timed = acks.where(F.col("received").isNotNull() & F.col("mig_load_num").isNotNull())
    joined = timed.join(F.broadcast(_first_arrivals(acks))).withColumn("__start", F.try_element_at("__first", F.col("mig_load_num")))
    # Difference of zone-less timestamps, so no session time zone (or its DST shifts) applies.
    hours = F.timestamp_diff("MICROSECOND", F.col("__start"), F.col("received")) / F.lit(3.6e9)
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return (
        joined.where(F.col("entity").isNotNull())
        .groupBy("entity")
        .agg(q.alias("__q"))
        .select(
            "entity",
            F.col("__q")[0].alias("p50_hours"),
            F.col("__q")[1].alias("p90_hours"),
            F.col("__q")[2].alias("p99_hours"),
        )
    )


def wave_error_trend(error_history: DataFrame, publications: DataFrame) -> DataFrame:
    """Per validated wave and rule (reported table, failed-column list): subscribers and rows
    reported, next to the subscribers the same rule reported in the previous validated wave.

    `error_history` is every published error report tagged with `published_wave`
    and `published_seq` (`StateStore.read_versions`); `publications` lists each
    report publication as (published_wave, published_seq), empty reports
    included. A wave validated twice counts with its latest report. A rule that
    reported errors in one wave and none in the next gets a row with zero in the
    next wave, so a data fix shows as a drop rather than a missing row.

    """
    latest = publications.groupBy("published_wave").agg(F.max("published_seq").alias("published_seq"))
    # One row per validated wave: a global window over it moves a handful of rows.
    order = latest.withColumn("next_wave", F.lead("published_wave").over(Window.orderBy("published_wave")))
    current = error_history.join(latest, ["published_wave", "published_seq"], "left_semi")
    per = current.groupBy(F.col("published_wave").alias("wave"), "table_name", "failed_columns").agg(
        F.count_distinct("subscriber_id").alias("subscribers"), F.count(F.lit(1)).alias("error_rows")
    )
    nxt = order.where(F.col("next_wave").isNotNull()).select(
        F.col("published_wave").alias("__from"), F.col("next_wave").alias("__to")
    )
    shifted = per.join(nxt, per["wave"] == nxt["__from"], "inner").select(
        F.col("__to").alias("__wave"),
        F.col("table_name").alias("__table"),
        F.col("failed_columns").alias("__cols"),
        F.col("subscribers").alias("previous_subscribers"),
    )
    cond = (
        (per["wave"] == shifted["__wave"])
        & per["table_name"].eqNullSafe(shifted["__table"])
        & per["failed_columns"].eqNullSafe(shifted["__cols"])
    )
    joined = per.join(shifted, cond, "full")
    subscribers = F.coalesce(F.col("subscribers"), F.lit(0))
    previous = F.coalesce(F.col("previous_subscribers"), F.lit(0))
    return joined.select(
        F.coalesce(F.col("wave"), F.col("__wave")).cast("int").alias("wave"),
        F.coalesce(F.col("table_name"), F.col("__table")).alias("table_name"),
        F.coalesce(F.col("failed_columns"), F.col("__cols")).alias("failed_columns"),
        subscribers.cast("long").alias("subscribers"),
        F.coalesce(F.col("error_rows"), F.lit(0)).cast("long").alias("error_rows"),
        previous.cast("long").alias("previous_subscribers"),
        (subscribers - previous).cast("long").alias("change"),
    )


def customer_wave_split(surrogate: DataFrame, whitelist: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Customers whose subscribers do not move together: their subscribers are whitelisted 'Y'
    in different sets of waves.

    The target accepts a customer once and the acknowledgement then flags every
    ledger row of that customer, so a customer whose subscribers are staged in
    different waves has subscribers flagged (and excluded from later waves)
    before their own service moved. A subscriber whitelisted only with 'N' has
    the empty set of waves. One row per such customer: its whitelisted
    subscribers, how many different wave sets they have, and the waves in which
    any of them was 'Y'.

    Each subscriber's wave set is built first (grouped on the subscriber, a
    high-cardinality key, at most one entry per wave). A customer holding a
    large share of all subscribers is then only a grouping key whose distinct
    wave sets are collected map-side, a few per task, before the shuffle.
    """
    yes_wave = F.when(F.col("mig_status_flg") == F.lit(rules.yes), F.col("mig_load_num"))
    per_sub = (
        whitelist.where(F.col("subscriber_id").isNotNull())
        .groupBy(F.col("subscriber_id").alias("__sub"))
        .agg(F.sort_array(F.collect_set(yes_wave)).alias("__waves"))
    )
    pairs = (
        surrogate.where(F.col("subscriber_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("subscriber_id", "customer_id")
        .distinct()
    )
    joined = pairs.join(per_sub, pairs["subscriber_id"] == per_sub["__sub"], "inner")
    per_customer = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.collect_set("__waves").alias("__sets"),
    )
    return per_customer.where(F.size("__sets") > 1).select(
        "customer_id",
        F.col("subscribers").cast("long").alias("subscribers"),
        F.size("__sets").cast("int").alias("wave_sets"),
        F.sort_array(F.array_distinct(F.flatten("__sets"))).alias("waves"),
    )
