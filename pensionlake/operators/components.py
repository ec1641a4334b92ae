"""Groups of connected things, found with joins and aggregates over their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.text import is_blank, normalize_company_code
from pensionlake.operators.identity import PLACEHOLDER_IDS
from pensionlake.operators.loads import write_version


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that links lead to, for ``links (a, b)``.

    A link from a node to itself lists a node without others.  Every round moves each
    node's label to the smallest label around it and then to that label's own label, so
    long chains close in few rounds.  Links are reduced to links between labels, so they
    get fewer with every round.  Rounds are written to the work folder.
    """
    spark = links.sparkSession
    links = write_version(spark, links.distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = write_version(spark, nodes.withColumn("component", F.col("node")), "labels")
    while not (links := write_version(spark, links.filter("a <> b").distinct(), "links")).isEmpty():
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        jump = least.select(F.col("a").alias("to"), F.col("to").alias("next"))
        moved = write_version(spark, least.join(jump, "to").select(F.col("a").alias("from"), F.col("next").alias("to")), "moves")
        labels = write_version(spark, labels.join(moved, labels["component"] == moved["from"], "left")
                               .select("node", F.coalesce("to", "component").alias("component")), "labels")
        links = (links.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    return labels


def company_groups(index_log: DataFrame) -> DataFrame:
    """Company ids that one key was ever mapped to, directly or through a chain.

    Each id is linked to the smallest id of its key, not to all others, so a key with
    many ids stays small.  Blank keys link nothing; placeholders are no ids.
    """
    log = index_log.select("lookup_type", "lookup_key", normalize_company_code("company_id").alias("id"))
    log = log.filter((F.col("id") != "") & ~F.col("id").isin(*PLACEHOLDER_IDS)).distinct()
    keyed = log.filter(~is_blank("lookup_key"))
    least = keyed.groupBy("lookup_type", "lookup_key").agg(F.min("id").alias("least")).alias("k")
    linked = keyed.alias("l").join(least, (F.col("l.lookup_key") == F.col("k.lookup_key"))
                                   & F.col("l.lookup_type").eqNullSafe(F.col("k.lookup_type")))
    links = linked.select(F.col("id").alias("a"), F.col("least").alias("b")).union(log.select("id", "id"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("company_id"), F.col("component").alias("group_id"), "group_size")
