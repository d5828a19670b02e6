"""Households and possible double registrations: people linked by shared contact details.

Two people are linked when their current rows share a phone number (not blank) or the same
ZIP code and street address (with a parsable street). Clusters are the connected components
of these links.

The links are never expanded into pairs. Each person is tied to the smallest key of each
*contact group* it belongs to, which connects the same people with one link for each member.
Group minima combine map-side, and are stored before the members meet them, so a phone shared
by millions of rows can be split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.components import connected_components
from rollcall.session import saved


def contact_groups(current: DataFrame) -> DataFrame:
    """``ncid, group``: each person's contact groups (phone, and ZIP with address)."""
    keyed = current.filter(F.col("ncid").isNotNull())
    phone = keyed.filter(F.trim(F.col("full_phone_number")) != "").select(
        "ncid", F.concat(F.lit("phone:"), F.col("full_phone_number")).alias("group")
    )
    address = keyed.filter(
        F.col("res_street_address").isNotNull() & (F.col("street_name") != "")
    ).select(
        "ncid",
        F.concat(
            F.lit("address:"),
            F.to_json(F.struct("zip_code", "res_street_address")),
        ).alias("group"),
    )
    return phone.unionByName(address).distinct()


def linked_people(groups: DataFrame) -> DataFrame:
    """``ncid, label`` for everyone who shares a group (``ncid``, ``group``) with another person,
    directly or through others; ``label`` is the smallest ``ncid`` reached."""
    groups = saved(groups.select("ncid", "group").distinct(), "contact-groups")
    hubs = groups.groupBy("group").agg(F.min("ncid").alias("hub"), F.max("ncid").alias("last"))
    hubs = saved(hubs.filter("hub != last").select("group", "hub"), "contact-hubs")
    links = groups.join(hubs, "group").select(F.col("ncid").alias("a"), F.col("hub").alias("b"))
    return connected_components(links).toDF("ncid", "label")


def sized(labels: DataFrame) -> DataFrame:
    """``ncid, label, size``: each person with the number of people under the same label."""
    sizes = saved(labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")), "cluster-sizes")
    return labels.join(sizes, "label").select("ncid", "label", "size")


def shared_contact_clusters(current: DataFrame) -> DataFrame:
    """``ncid, cluster_id, size`` for every person in a cluster of two or more people;
    ``cluster_id`` is the cluster's smallest ``ncid``."""
    return sized(linked_people(contact_groups(current))).withColumnRenamed("label", "cluster_id")
