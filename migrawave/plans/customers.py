"""Customers who are probably one person under two ids, by equal or nearly equal names.

Two names are at most one edit apart only if they become equal when one character is left out of
one or both. So every distinct name is indexed under itself and all its forms with one character less, and only names
that meet there are compared. Customers with the same names are counted as one group, so a common name costs no more than a
rare one: its holders are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def customer_names(names: DataFrame) -> DataFrame:
    """Distinct (customer_id, name): first and family name in lower case, with single blanks. Incomplete rows drop out."""
    text = lambda name: F.when(F.trim(name) != "", F.col(name))
    complete = names.where(text("customer_id").isNotNull() & text("first_name").isNotNull() & text("family_name").isNotNull())
    full = F.lower(F.concat_ws(" ", "first_name", "family_name"))
    return complete.select("customer_id", F.trim(F.regexp_replace(full, " +", " ")).alias("name")).distinct()


def one_edit_apart(names: DataFrame) -> DataFrame:
    """All pairs (name, other), both ways, of distinct names that differ by one edit: a character added,
    dropped or replaced, or two neighbours swapped.

    Names meet by a hash of their forms, so the forms themselves are never shuffled. Place 0 stands for the name itself. Each
    pair meets in one way only that the conditions admit, so no pair comes twice.
    """

    def form(name: str, place: str) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), F.col(place) - 1), F.substring(name, F.col(place) + 1, F.length(name)))
        return F.when(F.col(place) == 0, F.col(name)).otherwise(rest)

    def dropped(name: str, place: str, before: int = 0) -> Column:
        return F.substring(name, F.col(place) - before, F.lit(1))

    def longer(name: str, place: str, other_place: str) -> Column:
        # Leaving out any of several equal neighbours gives the same form; the first one counts.
        first = (F.col(place) == 1) | (dropped(name, place) != dropped(name, place, 1))
        return (F.col(other_place) == 0) & (F.col(place) > 0) & first

    places = names.select("name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("place"))
    forms = places.select("name", "place", F.xxhash64(form("name", "place")).alias("form"))
    others = forms.select(F.col("name").alias("other"), F.col("place").alias("other_place"), "form")
    both_shorter = (F.col("place") > 0) & (F.col("other_place") > 0)
    replaced = F.col("place") == F.col("other_place")
    swapped = (F.col("other_place") - F.col("place") == 1) & (dropped("name", "place") == dropped("other", "other_place"))
    edit = (both_shorter & (replaced | swapped)) | longer("name", "place", "other_place") | longer("other", "other_place", "place")
    met = forms.join(others, "form").where((F.col("name") != F.col("other")) & edit & (form("name", "place") == form("other", "other_place")))
    return met.select("name", "other")


def similar_customers(remote_names: DataFrame) -> DataFrame:
    """Per customer with a likely double: how many there are, and the closest by edits (0 or 1), then by id."""
    held = customer_names(remote_names)
    # Customers with the same set of names form a group, named by its smallest id.
    sets = held.groupBy("customer_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    groups = sets.groupBy("names").agg(F.min("customer_id").alias("group"), F.count("*").alias("members"))
    members = sets.join(groups, "names").select("customer_id", "group", "members").checkpoint()
    second = members.where(F.col("customer_id") != F.col("group")).groupBy("group").agg(F.min("customer_id").alias("second"))
    by_name = groups.select("group", "members", F.explode("names").alias("name")).checkpoint()

    names = by_name.select("name").distinct()
    near = one_edit_apart(names).withColumn("edits", F.lit(1)).unionByName(names.select("name", F.col("name").alias("other"), F.lit(0).alias("edits")))
    others = by_name.select(F.col("group").alias("other_group"), F.col("members").alias("others"), F.col("name").alias("other"))
    pairs = by_name.join(near, "name").join(others, "other").where(F.col("group") != F.col("other_group"))
    linked = pairs.groupBy("group", "other_group", "others").agg(F.min("edits").alias("edits"))
    found = linked.groupBy("group").agg(F.sum("others").alias("outside"), F.min(F.struct("edits", F.col("other_group").alias("id"))).alias("nearest"))

    inside = F.when(F.col("customer_id") == F.col("group"), F.col("second")).otherwise(F.col("group"))
    closest = F.least(F.when(F.col("members") > 1, F.struct(F.lit(0).alias("edits"), inside.alias("id"))), F.col("nearest"))
    alike = F.col("members") - 1 + F.coalesce("outside", F.lit(0))
    return (
        members.join(second, "group", "left")
        .join(found, "group", "left")
        .select("customer_id", alike.alias("alike_customers"), closest.alias("closest"))
        .where("alike_customers > 0")
        .select("customer_id", "alike_customers", F.col("closest.id").alias("closest_id"), F.col("closest.edits").alias("edits"))
    )
