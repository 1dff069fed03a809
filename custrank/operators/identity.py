"""Groups of customer records that share contact details, directly or through other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.session import materialize

PHONE_DIGITS = 10


def usable_contacts(customers: DataFrame) -> DataFrame:
    """Distinct ``customer_id``, ``contact``: comparable forms of the usable emails and phone numbers."""
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    found = F.array(
        F.when(email.rlike("(?s).@."), F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone:"), digits)),
    )
    return customers.select("customer_id", F.explode(F.array_compact(found)).alias("contact")).distinct()


def _to_least(links: DataFrame, *, larger: bool) -> DataFrame:
    """Links of every record's partners to the least record that it knows, itself included.

    With ``larger``, only partners greater than the record move; else the record and its smaller partners do.
    """
    if larger:
        links = links.unionByName(links.select(F.col("least").alias("record"), F.col("record").alias("least")))
    centre = links.groupBy("record").agg(F.min("least").alias("centre"))
    centre = centre.select("record", F.least("record", "centre").alias("centre"))
    moved = links.join(centre, "record")
    if larger:
        moved = moved.where("least > record").select(F.col("least").alias("record"), F.col("centre").alias("least"))
    else:
        moved = moved.select(F.explode(F.array("record", "least")).alias("record"), F.col("centre").alias("least"))
    return moved.where("record > least").distinct()


def identity_groups(customers: DataFrame) -> DataFrame:
    """Every distinct customer with the least customer_id of its group and the group's size.

    All holders of a contact are linked to the least of them, not to each other, so a contact shared
    by very many records gives one link for each. Links then move towards the least record of
    their group until nothing changes. Each round is written, so that a lost executor costs one round at most.
    """
    contacts = materialize(usable_contacts(customers), "contacts")
    least = contacts.groupBy("contact").agg(F.min("customer_id").alias("least"), F.count(F.lit(1)).alias("holders"))
    shared = contacts.join(least.where("holders > 1"), "contact")
    links = materialize(shared.where("customer_id > least").select(F.col("customer_id").alias("record"), "least").distinct(), "links")
    state = None
    while state != (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("record", "least"))).first()):
        links = materialize(_to_least(_to_least(links, larger=True), larger=False), "links")
    records = customers.select("customer_id").distinct().join(links.withColumnRenamed("record", "customer_id"), "customer_id", "left")
    records = records.select("customer_id", F.coalesce("least", "customer_id").alias("group_id"))
    sizes = records.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return records.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
