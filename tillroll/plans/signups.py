"""Customer ids that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph import components
from tillroll.operators.storage import stored


def link_repeated_signups(customers: DataFrame) -> DataFrame:
    """Groups of customers with nearly the same name and age: (cid, group_cid, group_size, name).

    ``customers`` has one row per cid. Names are compared in lower case and
    without white space. Two customers match if their ages differ by at most
    one year and their names by at most one inserted, deleted or replaced
    character; groups follow chains of matches.

    Customers equal in name and age are one node. Names that match share a key: both without the character
    at the same place, or one without a character and the other whole. Nodes
    that share a key are linked only to the first node of their own age and the ages beside it, which
    connects the same groups as all pairs would, but with a few links for each key.
    """
    compared = F.regexp_replace(F.lower("name"), r"(?U)\s+", "")
    people = stored(customers.select("cid", "name", "age", compared.alias("compared")), "people")
    nodes = people.where("compared != '' AND age IS NOT NULL").groupBy("compared", "age").agg(F.min("cid").alias("node"), F.count(F.lit(1)).alias("n"))
    nodes = stored(nodes, "people-by-name")

    def without(i):
        return F.concat(F.substring("compared", F.lit(1), i - 1), F.substring("compared", i + 1, F.length("compared")))

    places = F.sequence(F.lit(1), F.length("compared"))
    cut = nodes.select("node", "age", F.posexplode(F.transform(places, lambda i: F.sha2(without(i), 256))).alias("place", "rest"))
    cut = stored(cut, "shortened-names")
    # The same place left out on both sides: all names of a key match each other. Whole names match
    # themselves in the same way, at the ages beside their own.
    whole = nodes.select("node", "age", F.lit(-1).alias("place"), F.sha2("compared", 256).alias("rest"))
    firsts = stored(cut.unionByName(whole).groupBy("place", "rest", "age").agg(F.min("node").alias("first")), "first-of-each-key")
    same_age = cut.join(firsts, ["place", "rest", "age"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    older = firsts.select("place", "rest", (F.col("age") - 1).alias("age"), F.col("first").alias("b"))
    next_age = firsts.join(older, ["place", "rest", "age"]).select(F.col("first").alias("a"), "b")
    # One character more on one side.
    around = F.explode(F.array(F.col("age") - 1, F.col("age"), F.col("age") + 1)).alias("age")
    longer = cut.select("rest", around, F.col("node").alias("a")).join(whole.select("rest", "age", F.col("node").alias("b")), ["rest", "age"])
    links = same_age.unionByName(next_age).unionByName(longer.select("a", "b")).where("a != b")

    groups = nodes.join(components(links), "node", "left").select("compared", "age", "n", F.coalesce("component", "node").alias("group_cid"))
    sizes = groups.groupBy("group_cid").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    groups = groups.select("compared", "age", "group_cid").join(sizes, "group_cid")
    return people.join(groups, ["compared", "age"]).select("cid", "group_cid", "group_size", "name")
