"""Near-duplicate vectors through random-hyperplane hashing.

Each hash table cuts space by a few random planes; vectors on the same sides
of all of them share a bucket and are compared exactly. The numbers of planes
and tables follow from the number of vectors and the wanted recall. Equal
vectors are hashed once. Large buckets are cut into blocks, and each pair of
blocks is compared in its own task, so no task holds a whole bucket. Tasks
return link counts and one link per vector, never all pairs.

Blocks first get the vectors rounded to one byte a number. The vectors themselves
follow where these leave a link possible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.components import components
from spells.llm.stored import stored

#: Vectors that a bucket should hold on average, and those that one block may hold.
BUCKET_ROWS, BLOCK_ROWS = 256, 512


def plan_tables(vectors: int, least: float, missed: float) -> tuple[int, int]:
    """Planes per table and tables, such that a pair with cosine ``least``
    shares no bucket with probability ``missed`` at most."""
    planes = max(1, math.ceil(math.log2(max(2, vectors / BUCKET_ROWS))))
    same_side = 1 - math.acos(least) / math.pi
    return planes, max(1, math.ceil(math.log(missed) / math.log(1 - same_side**planes)))


def as_matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # very large or small numbers keep their direction
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def in_bytes(vectors: np.ndarray) -> np.ndarray:
    """Vectors stretched to a largest number of 127 and rounded."""
    return np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)


def _hashed(vectors: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    """Add ``buckets``, the vector's bucket in each table, and ``rounded``, its
    direction in one signed byte a number."""

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in set(batch.column("dims").to_pylist()):
                part = batch.filter(pa.compute.equal(batch.column("dims"), dims))
                sides = np.random.default_rng([seed, dims]).normal(size=(dims, tables * planes))
                units = as_matrix(part.column("embedding"), dims)
                above = (units @ sides > 0).reshape(-1, tables, planes)
                buckets = (above << np.arange(planes)).sum(axis=2)
                rounded = pa.array(map(bytes, in_bytes(units)), pa.binary())
                lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), buckets.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, rounded], names)

    schema = T.StructType([
        *vectors.schema, T.StructField("buckets", T.ArrayType(T.LongType())), T.StructField("rounded", T.BinaryType())
    ])
    names = schema.names
    return vectors.mapInArrow(hash_all, schema)


def may_link(rounded: np.ndarray, block: np.ndarray, left: int, right: int, least: float) -> np.ndarray:
    """Rows of two blocks, or of one, that can have a cosine of ``least`` with
    another row. Rounding moves each number by half at most, which bounds the
    angle that it turns a vector by; no link is ruled out."""
    vectors = rounded.astype(np.float32)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    moved = math.sqrt(vectors.shape[1]) / 2
    turned = math.asin(min(1.0, moved / max(moved, float(lengths.min()) - moved)))
    enough = math.cos(min(math.pi, math.acos(least) + 2 * turned)) - 1e-4  # for single precision
    vectors /= lengths
    ours, others = np.flatnonzero(block == left), np.flatnonzero(block == right)
    near = vectors[ours] @ vectors[others].T >= enough
    if left == right:
        np.fill_diagonal(near, False)
    return np.union1d(ours[near.any(axis=1)], others[near.any(axis=0)])


def link_block(cell: pa.Table, table: int, left: int, right: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare two blocks of a bucket, or one with itself. Returns, for each
    linked vector, its row, the copies linked to it, and the first row that it
    reaches. A pair that an earlier table has found is not counted again."""
    vectors = as_matrix(cell.column("embedding").combine_chunks(), cell.column("dims")[0].as_py())
    block = cell.column("block").to_numpy()
    copies = cell.column("copies").to_numpy()
    buckets = cell.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    ours, others = np.flatnonzero(block == left), np.flatnonzero(block == right)
    a, b = np.nonzero(vectors[ours] @ vectors[others].T >= least)
    a, b = ours[a], others[b]
    new = a < b if left == right else np.ones(len(a), dtype=bool)
    for earlier in range(table):
        new &= buckets[a, earlier] != buckets[b, earlier]
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(block)) + np.bincount(b, copies[a], len(block))
    first = np.arange(len(block))
    while True:
        lower = np.minimum(first[a], first[b])
        before = first.copy()
        np.minimum.at(first, a, lower)
        np.minimum.at(first, b, lower)
        if (first == before).all():
            break
    linked = np.flatnonzero(links)
    return linked, links[linked].astype(np.int64), first[linked]


def near_vectors(embeddings: DataFrame, least: float = 0.9, missed: float = 0.001, seed: int = 11,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group linked ones.

    One row per row of ``embeddings``: the id, n_links (other rows linked
    directly), component_id (smallest id reachable) and kept (whether that is
    the row's own id). Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing, nor do vectors of other lengths. Other
    columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = rows.filter(usable).groupBy("embedding").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(
        classes.select(F.monotonically_increasing_id().alias("class"), "*", F.size("embedding").alias("dims")), "vectors"
    )
    planes, tables = plan_tables(classes.count(), least, missed)
    hashed = _hashed(classes.select("class", "embedding", "copies", "dims"), planes, tables, seed)
    hashed = stored(hashed, "hashed-vectors")
    placed = hashed.select("class", "rounded", "dims", F.posexplode("buckets").alias("table", "bucket"))
    key = ["dims", "table", "bucket"]
    sizes = placed.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = placed.join(sizes, key).withColumn("block", block).withColumn("other", other).select(
        "class", "rounded", "block", *key,
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
    )
    cell_key = [*key, "left", "right"]

    def sift(values: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        left, right = (k.as_py() for k in values[3:])
        rounded = np.frombuffer(b"".join(cell.column("rounded").to_pylist()), np.int8).reshape(len(cell), -1)
        return cell.drop_columns(["rounded"]).take(may_link(rounded, cell.column("block").to_numpy(), left, right, least))

    sifted = cells.groupBy(cell_key).applyInArrow(sift, cells.drop("rounded").schema)
    close = sifted.join(hashed.select("class", "embedding", "copies", "buckets"), "class")

    def compare(values: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        _, table, _, left, right = (k.as_py() for k in values)
        linked, links, first = link_block(cell, table, left, right, least)
        names = cell.column("class").to_numpy()
        return pa.table({"class": names[linked], "links": links, "first": names[first]})

    found = stored(
        close.groupBy(cell_key).applyInArrow(compare, "class long, links long, first long"), "vector-links"
    )
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    roots = components(found.select("class", "first")).withColumnRenamed("node", "class")
    rooted = classes.join(roots, "class", "left").join(counts, "class", "left").select(
        "embedding", "first_id", F.coalesce("root", "class").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    first_ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stored(rooted.join(first_ids, "root").select("embedding", "n_links", "component_id"), "vector-groups")
    # A null never equals a null here, and unusable vectors have no label.
    out = rows.join(labels, "embedding", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )
