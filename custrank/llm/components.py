"""Connected components of a graph of links, by alternating star operations.

Each pass joins and groups the links; no task or driver ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Links (node, other) with ``least``, the smallest of the node and all its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link.

    ``links`` has the columns ``node`` and ``other``, in any direction; repeated links, null
    ends and links of a node to itself do no harm. Every pass writes its links to the
    session's shared checkpoint folder, so a lost executor costs one pass at most. Passes
    end when every node is linked to the smallest of its component and to no other.
    """
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links = materialize(links.where("node > other").distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Every node hands its larger neighbours to the smallest node it knows ...
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        # ... and then its smaller neighbours, and itself.
        small = _with_least(large)
        links = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        links = materialize(links.where("node > other").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.withColumnRenamed("other", "component").unionByName(roots)
