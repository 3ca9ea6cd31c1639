"""Connected components of a graph whose links lie in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spells.llm.stored import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself:
    its larger neighbours (``large``), or its smaller ones and itself."""
    if large:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
    if large:  # a root can have very many links; Spark splits joins of plain tables
        least = stored(least, "roots")
    joined = sides.join(least, "a")
    if large:
        kept = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        kept = joined.select("b", "root").union(least.select("a", "root")).toDF("a", "b")
    return kept.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, the smallest
    node that it reaches. ``links`` has two columns of one ordered type.

    Large and small stars take turns until nothing changes; each turn is
    stored, so a lost executor costs one turn at most. A node's links are
    summed up before they are shuffled, and hot nodes are split by the join.
    Links with a null end or from a node to itself are ignored.
    """
    links = stored(links.toDF("a", "b").filter("a <> b").distinct(), "links")
    mark = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "stars")
        # Two tables are equal when their rows' hashes add up to the same.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.toDF("node", "root")
        mark = now
