"""Eligibility: which subscribers may move in a wave (the whitelist) and the progress ledger.

A wave is a stamp, not a selection: every run considers all subscribers,
appends a whitelist row per candidate product, and marks candidates 'N'
when a precondition fails (several DSL profiles, an open order, an earlier
acceptance). The ledger gets one row per newly seen subscriber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.functions.text import map_prefix, present
from migrawave.operators.mutations import merge_insert_rows, update_where, update_where_in
from migrawave.operators.relational import descend, duplicate_keys, not_in
from migrawave.sources.schemas import PROGRESS, WHITELIST
from migrawave.sources.tables import Sources

FLAG = "mig_status_flg"
LEDGER_FLAGS = ("service_flg", "service_attr_flg", "service_point_flg", "customer_flg")


def empty_whitelist(spark) -> DataFrame:
    return spark.createDataFrame([], WHITELIST)


def empty_progress(spark) -> DataFrame:
    return spark.createDataFrame([], PROGRESS)


def subscriber_products(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Live products with a subscriber id and no provisioning marker.

    One row per (product row, 'subscriber_id' attribute row): status is neither
    NULL nor 'inactive', and the product has no 'oss_provisioning' attribute row
    of any value. Any product code. Columns: ident, subscriber_id, prod_num, status.
    """
    status = F.col("status")
    products = src.scan(
        "product",
        present(status) & (status != F.lit(rules.inactive_status)),
        columns=["ident", "prod_num", "status"],
    )
    provisioned = src.attribute(rules.provisioning_attr).select(F.col("prod_ident").alias("__prov"))
    live = products.join(provisioned, products["ident"] == provisioned["__prov"], "left_anti")
    subs = src.attribute(rules.subscriber_attr)
    return live.join(subs, live["ident"] == subs["prod_ident"], "inner").select(
        "ident", F.col("val").alias("subscriber_id"), "prod_num", "status"
    )


def _open(status_col: str, rules: WaveRules):
    s = F.col(status_col)
    return present(s) & ~s.isin(*rules.closed_statuses)


def open_item_subscribers(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Subscribers on an open order item (status set and not closed) whose order header exists."""
    items = src.scan("open_order_item", _open("inter_status", rules), columns=["busn_inter_ident", "prod_ident"])
    headers = src.scan("open_order", columns=["ident"])
    open_items = items.join(headers, items["busn_inter_ident"] == headers["ident"], "left_semi")
    subs = src.attribute(rules.subscriber_attr, table="open_product_attr").where(F.col("val").isNotNull())
    return (
        subs.join(open_items, subs["prod_ident"] == open_items["prod_ident"], "left_semi")
        .select(F.col("val").alias("subscriber_id"))
        .distinct()
    )


def open_order_subscribers(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Subscribers on any item of an order whose header is open (item status ignored)."""
    headers = src.scan("open_order", _open("inter_status", rules), columns=["ident"])
    items = src.scan("open_order_item", columns=["busn_inter_ident", "prod_ident"])
    on_open = items.join(headers, items["busn_inter_ident"] == headers["ident"], "left_semi")
    subs = src.attribute(rules.subscriber_attr, table="open_product_attr").where(F.col("val").isNotNull())
    return (
        subs.join(on_open, subs["prod_ident"] == on_open["prod_ident"], "left_semi")
        .select(F.col("val").alias("subscriber_id"))
        .distinct()
    )


def dsl_profiles(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Every DSL profile path two levels below a product carrying a subscriber id.

    Root: a 'subscriber_id' attribute row (root status and code ignored). Child:
    status exactly 'active'. Grandchild: any status, with an 'mmo_profile' value
    whose first four characters are a DSL prefix. One row per path.
    Columns: subscriber_id, tariff (the whole value), technology.
    """
    roots = src.attribute(rules.subscriber_attr).select(
        F.col("prod_ident").alias("root"), F.col("val").alias("subscriber_id")
    )
    links = ["ident", "parent_ident"]
    active = src.scan("product", F.col("status") == F.lit(rules.active_status), columns=links)
    paths = descend(roots, "root", src.scan("product", columns=links), [lambda _: active, None])
    val = F.col("val")
    prefixes = [code for code, _ in rules.technology_by_prefix]
    dsl_cond = None
    for code in prefixes:
        c = val.startswith(code)
        dsl_cond = c if dsl_cond is None else dsl_cond | c
    profiles = src.scan(
        "product_attr", F.col("prod_spec_char_ident") == F.lit(rules.profile_attr), dsl_cond,
        columns=["prod_ident", "val"],
    ).select(F.col("prod_ident").alias("__leaf"), F.col("val").alias("tariff"))
    return paths.join(profiles, paths["level_2"] == profiles["__leaf"], "inner").select(
        "subscriber_id", "tariff", map_prefix(F.col("tariff"), rules.technology_by_prefix).alias("technology")
    )


def multi_profile_subscribers(dsl: DataFrame) -> DataFrame:
    """Subscribers (NULL as one group) with more than one DSL profile path."""
    return duplicate_keys(dsl, "subscriber_id", "profile_rows")


def eligible_subscribers(
    products: DataFrame, open_items: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES
) -> DataFrame:
    """Candidate whitelist rows: internet subscriber products not blocked by an open item.

    NOT IN semantics: with no open items every candidate is kept, NULL subscribers
    included; otherwise NULL subscribers are dropped. `open_items` holds no NULL.
    """
    candidates = products.where(F.col("prod_num") == F.lit(rules.internet_code))
    kept = not_in(candidates, "subscriber_id", open_items, "subscriber_id", keys_may_be_null=False)
    return kept.select(
        "subscriber_id",
        F.col("prod_num").alias("sub_type"),
        F.lit(rules.yes).alias(FLAG),
        F.lit(wave).cast("int").alias("mig_load_num"),
    )


def wave_reset(whitelist: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Set every existing whitelist row of the wave to 'N' before it is selected again."""
    return update_where(whitelist, F.col("mig_load_num") == F.lit(wave), {FLAG: F.lit(rules.no)})


def exclude_multi_profile(whitelist: DataFrame, multi: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """'N' on whitelist rows of every wave whose subscriber has several DSL profile paths."""
    return update_where_in(whitelist, "subscriber_id", multi, "subscriber_id", {FLAG: F.lit(rules.no)})


def exclude_open_orders(
    whitelist: DataFrame, open_orders: DataFrame, wave: int, rules: WaveRules = DEFAULT_RULES
) -> DataFrame:
    """'N' on this wave's whitelist rows whose subscriber is on an open order header."""
    return update_where_in(
        whitelist,
        "subscriber_id",
        open_orders,
        "subscriber_id",
        {FLAG: F.lit(rules.no)},
        scope=F.col("mig_load_num") == F.lit(wave),
    )


def migrated_subscribers(progress: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Ledger subscribers with any part already accepted by the target."""
    any_yes = None
    for flag in LEDGER_FLAGS:
        c = F.col(flag) == F.lit(rules.yes)
        any_yes = c if any_yes is None else any_yes | c
    return progress.where(any_yes).select("subscriber_id")


def exclude_migrated(whitelist: DataFrame, progress: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """'N' on whitelist rows of every wave whose subscriber has a 'Y' ledger flag."""
    return update_where_in(
        whitelist, "subscriber_id", migrated_subscribers(progress, rules), "subscriber_id", {FLAG: F.lit(rules.no)}
    )


def candidates(
    products: DataFrame, open_items: DataFrame, multi: DataFrame, open_orders: DataFrame, rules: WaveRules = DEFAULT_RULES
) -> DataFrame:
    """Whitelist rows that every wave appends, with the flags that the extracts decide; each wave puts its number on them."""
    rows = exclude_multi_profile(eligible_subscribers(products, open_items, 0, rules), multi, rules)
    return exclude_open_orders(rows, open_orders, 0, rules)


def exclude_subscribers(whitelist: DataFrame, subscribers: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """'N' on whitelist rows of every wave of these subscribers. Rows that are 'N' already take no part in the join."""
    settled = F.col(FLAG).eqNullSafe(F.lit(rules.no))
    rest = update_where_in(whitelist.where(~settled), "subscriber_id", subscribers, "subscriber_id", {FLAG: F.lit(rules.no)}, many=True)
    return whitelist.where(settled).unionByName(rest)


def seed_progress_rows(progress: DataFrame, whitelist: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """New ledger rows: one per whitelist row (any flag or wave) of a subscriber not in the ledger.

    Matching is against the ledger as it was before, so a new subscriber with two
    whitelist rows gets two ledger rows, and a NULL subscriber always gets one.
    """
    return merge_insert_rows(progress, new_ledger_rows(whitelist, rules), [("subscriber_id", F.col("subscriber_id"))])


def new_ledger_rows(whitelist: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """The ledger row of each whitelist row when its subscriber is new."""
    return whitelist.select(
        "subscriber_id",
        *[F.lit(rules.no).alias(f) for f in LEDGER_FLAGS],
        F.lit(None).cast("string").alias("customer_id"),
    )


def select_wave(
    src: Sources,
    wave: int,
    whitelist: DataFrame | None = None,
    progress: DataFrame | None = None,
    rules: WaveRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """One selection of a wave: the whitelist and ledger after it.

    Reset this wave's rows, append the candidates, mark multi-profile subscribers
    (all waves), open-order subscribers (this wave) and already migrated ones
    (all waves) 'N', and seed the ledger. The ledger seed adds only 'N' flags, so
    the migrated test can read the ledger from before the seed.
    """
    spark = src.spark
    whitelist = whitelist if whitelist is not None else empty_whitelist(spark)
    progress = progress if progress is not None else empty_progress(spark)
    products = subscriber_products(src, rules)
    wl = wave_reset(whitelist, wave, rules).unionByName(
        eligible_subscribers(products, open_item_subscribers(src, rules), wave, rules)
    )
    wl = exclude_multi_profile(wl, multi_profile_subscribers(dsl_profiles(src, rules)), rules)
    wl = exclude_open_orders(wl, open_order_subscribers(src, rules), wave, rules)
    wl = exclude_migrated(wl, progress, rules)
    new_ledger = progress.unionByName(seed_progress_rows(progress, wl, rules))
    return wl, new_ledger
