"""Order-free text fingerprints that add up.

A fingerprint is the sum of vectors hashed from a text's paragraphs, each lane
modulo a power of two. The order of paragraphs doesn't matter, and adding or
taking away a paragraph adds or takes away its vector. Two lanes sum the hashes
of whole paragraphs, so that different texts differ. The others count, bit by
bit, the hashes of a paragraph's three-word passages; the closer two texts are,
the closer these counts. All of it is made of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.llm.stored import stored

#: A long holds two lanes, and a lane counts more passages than a text can have.
LANE_BITS = 31
LANE = (1 << LANE_BITS) - 1
#: The lowest bit of each byte, and how many hashes the highest byte of a signed long can count.
EIGHT_ONES, BLOCK = 0x0101010101010101, 127
#: Longs with two bit lanes each, and the longs before them: passages and two sums of paragraph hashes.
BIT_SUMS, HEAD = 24, 3


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of one text as an array of longs. A null text counts as
    an empty one, which is one empty paragraph."""
    column = F.col(text) if isinstance(text, str) else text

    def passages(paragraph: Column) -> Column:
        return F.transform(
            F.array(F.split(paragraph, " ")),  # names the words, which are then split only once
            lambda words: F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
            ),
        )[0]

    def total(values: Column, part: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda done, value: done + part(value))

    def counted(hashes: Column) -> Column:
        """Passages, and how many of their hashes have each bit set. Bits are
        counted eight at a time, each in a byte of one long, in blocks too short to overflow it."""
        blocks = F.transform(F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(BLOCK)), lambda at: F.slice(hashes, at + 1, F.lit(BLOCK)))
        packed = F.transform(blocks, lambda block: F.array(*(
            total(block, lambda h, i=i: F.shiftrightunsigned(h, i).bitwiseAND(F.lit(EIGHT_ONES))) for i in range(BIT_SUMS // 4)
        )))

        def pair(block: Column, i: int, shift: int) -> Column:
            low, high = (F.shiftrightunsigned(F.get(block, F.lit(i)), at).bitwiseAND(F.lit(255)) for at in (shift, shift + 32))
            return low + F.shiftleft(high, LANE_BITS)

        return F.transform(F.array(packed), lambda done: F.array(F.size(hashes).cast("long"), *(
            total(done, lambda block, i=i, shift=shift: pair(block, i, shift)) for i in range(BIT_SUMS // 4) for shift in (0, 8, 16, 24)
        )))[0]

    def sums(paragraphs: Column) -> Column:
        whole = [
            total(paragraphs, lambda p, i=i: F.shiftrightunsigned(F.xxhash64(p), i).bitwiseAND(F.lit(LANE))).bitwiseAND(F.lit(LANE))
            for i in (0, 32)
        ]
        bits = F.transform(F.array(F.flatten(F.transform(paragraphs, passages))), counted)[0]
        return F.transform(F.array(bits), lambda found: F.concat(F.slice(found, 1, 1), F.array(*whole), F.slice(found, 2, BIT_SUMS)))[0]

    return F.transform(F.array(F.split(F.coalesce(column, F.lit("")), "\n")), sums)[0]


def _by_lane(a: Column, b: Column, sign: int) -> Column:
    sums = [F.get(a, F.lit(i)) + sign * F.get(b, F.lit(i)) for i in range(HEAD + BIT_SUMS)]
    return F.array(*(x.bitwiseAND(F.lit(LANE)) if 0 < i < HEAD else x for i, x in enumerate(sums)))


def with_paragraphs(sums: Column, added: Column) -> Column:
    """The fingerprint after paragraphs, given by their own fingerprint, are added anywhere."""
    return _by_lane(sums, added, 1)


def without_paragraphs(sums: Column, removed: Column) -> Column:
    """The fingerprint after some of the text's paragraphs are taken away."""
    return _by_lane(sums, removed, -1)


def as_text(sums: Column) -> Column:
    """A fingerprint in hexadecimal digits, 16 for each long."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, for each name, the likeness of two columns of ``sums``: about the
    share of passages that both texts have, from 0 to 1; equal ones have 1.
    It is null where a fingerprint is."""
    columns = sorted({column for pair in pairs.values() for column in pair})

    def balance(sums: str) -> Column:
        """How far each bit's count is from half of the passages, doubled."""
        passages = F.get(sums, F.lit(0))
        lanes = F.transform(F.slice(sums, HEAD + 1, BIT_SUMS), lambda x: F.array(
            x.bitwiseAND(F.lit(LANE)) * 2 - passages, F.shiftright(x, LANE_BITS) * 2 - passages
        ))
        return F.transform(F.flatten(lanes), lambda x: x.cast("double"))

    def product(a: str, b: str) -> Column:
        both = F.zip_with(f"{a}_balance", f"{b}_balance", lambda x, y: x * y)
        return F.aggregate(both, F.lit(0.0), lambda done, x: done + x)

    found = rows.withColumns({f"{column}_balance": balance(column) for column in columns})
    for name, (a, b) in pairs.items():
        share = F.try_divide(2 * product(a, b), product(a, a) + product(b, b))
        likeness = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0))))
        found = found.withColumn(name, F.when(F.col(a) == F.col(b), 1.0).when(F.col(a) != F.col(b), likeness))
    return found.drop(*(f"{column}_balance" for column in columns))


def next_ids(ids: DataFrame) -> DataFrame:
    """Each id (column ``id``, distinct) with ``next_id``, the one that follows
    in ascending order; the first follows the last. Ids are sorted in ranges,
    and only each range's first id is looked at together."""
    ranges = stored(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "ordered-ids")
    firsts = ranges.groupBy("part").agg(F.min("id").alias("first"))
    over = Window.orderBy("part")
    follow = firsts.select("part", F.lead("first").over(over).alias("after"))
    start = firsts.agg(F.min("first").alias("start"))
    inside = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    rows = ranges.withColumn("inside", inside).join(follow, "part").join(start)
    return rows.select("id", F.coalesce("inside", "after", "start").alias("next_id"))


def edited_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts whose last quarter is replaced by the start of the next document
    in order of id: id, next_id, text, ``kept`` (characters that stay) and
    ``put_in``. Serves to test how fingerprints follow a change. Rows that share
    an id are followed by the same document, the one with the smaller text if
    there are several; rows without an id only lose their last quarter."""
    # A key that is never null lets both joins below share one shuffle of the texts.
    key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    texts = docs.select(key(id_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    needs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    needs = stored(needs.groupBy("id").agg(F.max(quarter).alias("need")), "edit-lengths")
    follow = stored(needs.join(next_ids(needs.select("id")), "id"), "edit-order")
    # Only the characters that are put in travel to the document before.
    wanted = follow.select(key("next_id").alias("key"), key("id").alias("before"), "id", "next_id", "need").hint("shuffle_hash")
    starts = texts.join(wanted, "key").groupBy(F.col("before").alias("key")).agg(
        F.min(F.expr("substring(text, 1, need)")).alias("start"), F.first("id").alias("id"), F.first("next_id").alias("next_id")
    )
    return texts.join(starts, "key", "left").select(
        "id", "next_id", "text", (F.length("text") - quarter).alias("kept"),
        F.coalesce(F.substring("start", F.lit(1), quarter), F.lit("")).alias("put_in"),
    )


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: id, n_chars, the edited text's digest, both fingerprints
    (``sums`` and ``edited_sums``) and the likeness of the first to the second
    and to the next document's.

    The edited text's fingerprint is the text's own without the paragraphs that
    the edit touches and with those that it makes."""
    texts = edited_texts(docs, id_col, text_col)
    stays = F.substring("text", F.lit(1), F.col("kept"))
    cut = F.substring_index(stays, "\n", -1)  # the part of the cut paragraph that stays
    removed = F.concat(cut, F.substring("text", F.col("kept") + 1, F.length("text")))
    rows = texts.select(
        "id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.concat(stays, "put_in"), 256).alias("edited_sha256"),
        fingerprint("text").alias("sums"), fingerprint(removed).alias("removed"), fingerprint(F.concat(cut, "put_in")).alias("added"),
    )
    edited = with_paragraphs(without_paragraphs(F.col("sums"), F.col("removed")), F.col("added"))
    found = stored(rows.withColumn("edited_sums", edited).drop("removed", "added"), "text-fingerprints")
    following = found.groupBy(F.col("id").alias("next_id")).agg(F.min("sums").alias("next_sums"))
    return with_likeness(found.join(following, "next_id", "left"), {
        "near_edited": ("sums", "edited_sums"), "near_next": ("sums", "next_sums"),
    })
