"""Sharding by extendible hashing.

A row's hash is read bit by bit. The directory starts with one shard and splits
only shards that exceed the byte limit, each on its next bit, until all fit.
Sizes are summed up by hash prefix, twelve bits at a time, so the directory is
built from small tables and never gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.llm.stored import stored

HASH_BITS = 63
BITS_A_PASS = 12


def _prefix(bits: int) -> Column:
    return F.shiftright("hashed", HASH_BITS - bits)


def _split(leaves: DataFrame, start: int, bits: int, limit: int) -> DataFrame:
    """The shard of each ``leaf``, a prefix of ``bits`` bits: the shortest
    prefix from ``start`` bits on whose rows fit the limit. Leaves that don't
    fit themselves are left out."""
    levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(bits)))).withColumn(
        "prefix", F.call_function("shiftright", F.col("leaf"), F.lit(bits) - F.col("depth"))
    )
    sums = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
    # A row over the limit gets a shard for itself; rows with one hash are cut later.
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == HASH_BITS)
    shard = F.struct("depth", "prefix", "shard_bytes", "shard_rows")
    return levels.join(sums.filter(fits), ["depth", "prefix"]).groupBy("leaf").agg(F.min(shard).alias("shard"))


def assign(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` as the struct ``document``, with ``n_bytes`` (of
    the text in UTF-8; 0 if null) and ``shard``, ``s`` and the shard's prefix.

    The texts of a shard have ``limit`` bytes at most, unless it is a single
    row. Equal rows have equal hashes: when they alone exceed the limit they are
    dealt out at random to groups of about half its size, and each group is cut
    into numbered shards by its running total.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64(id_col, text_col), 1).alias("hashed"),
    )
    rest, start, placed = rows.select("hashed", "n_bytes"), 0, None
    while True:
        bits = min(start + BITS_A_PASS, HASH_BITS)
        sizes = rest.groupBy(_prefix(bits).alias("leaf")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        leaves = stored(sizes, "shard-sizes")
        found = stored(_split(leaves, start, bits, limit), "shard-directory")
        rows = rows.withColumn("leaf", _prefix(bits)).join(found.withColumnRenamed("shard", f"shard_{bits}"), "leaf", "left").drop("leaf")
        placed = F.col(f"shard_{bits}") if placed is None else F.coalesce(placed, F.col(f"shard_{bits}"))
        large = leaves.join(found, "leaf", "left_anti")
        if large.isEmpty():
            break
        rest = rest.withColumn("leaf", _prefix(bits)).join(large.select("leaf"), "leaf", "left_semi").drop("leaf")
        start = bits
    rows = rows.select("document", "n_bytes", placed.alias("shard"))
    bits = F.when(F.col("shard.depth") > 0, F.lpad(F.bin("shard.prefix"), F.col("shard.depth"), F.lit("0"))).otherwise("")
    over = F.coalesce((F.col("shard.shard_bytes") > limit) & (F.col("shard.shard_rows") > 1), F.lit(False))
    name = F.concat(F.lit("s"), bits)
    groups = F.ceil(2 * F.col("shard.shard_bytes") / limit)
    dealt = rows.filter(over).select("*", name.alias("name"), F.pmod(F.xxhash64(F.monotonically_increasing_id()), groups).alias("group"))
    group = Window.partitionBy("name", "group")
    before = F.sum("n_bytes").over(group.orderBy("n_bytes").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_bytes")
    # Rows that begin within one stretch fit together, even if the last of them is the longest.
    stretch = F.greatest(F.lit(1), limit - F.max("n_bytes").over(group) + 1)
    dealt = dealt.withColumn("piece", F.floor(before / stretch))
    return rows.filter(~over).select("document", "n_bytes", name.alias("shard")).unionByName(
        dealt.select("document", "n_bytes", F.concat_ws("-", "name", "group", "piece").alias("shard"))
    )


def write_shards(docs: DataFrame, path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each shard of :func:`assign` to a folder of its own in ``path``,
    named by its prefix. Spark sizes the tasks, so a large shard may have several
    files. An empty table makes no shard."""
    assign(docs, limit, id_col, text_col).hint("rebalance", "shard").write.partitionBy("shard").option(
        "compression", "zstd"
    ).parquet(path)
