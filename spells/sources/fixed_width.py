"""Fixed-width monthly members: headers, data lines and slicing by name.

Input is a table of lines ``(archive, member, line_no, line)``, one row per
line of a member, as the archive and text scans produce it. A header line
starts with ``# DTG``; its space-separated words name the columns and their
character offsets say where each column starts (the first column starts at
0, so data written from the line start is not cut). A header governs the
lines after it until the next header of the same member.

The plan never gathers a member's lines in one task. Headers are few (about
one per member): they are reduced to one row per member holding its header
layouts, and that table is joined to the lines. When it is small enough it
is broadcast and the lines are not shuffled at all; otherwise it is a plain
equi-join on (archive, member), left to adaptive execution, which splits
skewed members. Slicing itself is ``substr`` on the line with offsets read
from the layout arrays, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spells.functions.months import MonthRange
from spells.functions.parsing import WHITE_SPACE, parse_reading_time, parse_temperature

HEADER_PREFIX = "# DTG"
FIELDS = ("dtg", "location", "name", "tx_dryb_10", "tn_dryb_10", "t_dryb_10")
LINE_KEYS = ("archive", "member")

MONTH_FILE_PREFIX = "kis_tot_"
_MONTH_FILE = r"^kis_tot_\d{6}$"


def is_header(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.startswith(HEADER_PREFIX)


def is_data_like(line: Column | str = "line") -> Column:
    """Not a comment and holds a non-white-space character."""
    c = F.col(line) if isinstance(line, str) else line
    return ~c.startswith("#") & c.rlike(r"\S")


def member_month(member: Column | str = "member") -> Column:
    """The text after the last ``kis_tot_`` of a member name, white space
    removed; null when the name has no ``kis_tot_``."""
    c = F.col(member) if isinstance(member, str) else member
    return F.when(c.contains("kis_tot_"), F.btrim(F.substring_index(c, "kis_tot_", -1), F.lit(WHITE_SPACE)))


def is_month_in(months: MonthRange, member: str = "member") -> Column:
    """Whether a member is a monthly file with a month in the range.

    Members whose names begin with a month outside the range are passed over by
    their names alone, which lets Parquet skip their lines; other spellings
    take the closer test."""
    code, name = member_month(member), F.col(member)
    found = code.isNotNull() & months.code_predicate(code)
    if months == MonthRange():
        return found
    other_spelling = (name < MONTH_FILE_PREFIX + "0") | (name >= MONTH_FILE_PREFIX + ":")
    return found & (months.name_predicate(member, MONTH_FILE_PREFIX) | other_spelling)


def select_month_members(lines: DataFrame, months: MonthRange = MonthRange()) -> DataFrame:
    """Distinct (archive, member, month) of monthly observation members whose
    month lies in the range; notes and renamed copies are skipped."""
    members = lines.filter(is_month_in(months)).select("archive", "member").distinct()
    return members.withColumn("month", member_month("member"))


def is_exact_month_file(member: Column | str = "member") -> Column:
    """True for names that are exactly ``kis_tot_YYYYMM`` with a real month."""
    c = F.col(member) if isinstance(member, str) else member
    return c.rlike(_MONTH_FILE) & F.substring(c, 13, 2).cast("int").between(1, 12)


def header_layouts(lines: DataFrame) -> DataFrame:
    """One row per header line: ``archive, member, line_no, names, starts``.

    Words after ``# `` are found with a regular expression; each start is 2
    plus the lengths of the words (with their trailing spaces) before it,
    and the first start is 0.
    """
    rest = F.substring("line", F.lit(3), F.length("line"))
    words = F.regexp_extract_all(rest, F.lit(r"[^ ]+ *"), 0)
    starts = F.transform(
        words,
        lambda w, i: F.when(i == 0, F.lit(0)).otherwise(
            F.lit(2) + F.aggregate(F.slice(words, 1, i), F.lit(0), lambda acc, x: acc + F.length(x))
        ),
    )
    return (
        lines.filter(is_header("line"))
        .select(*LINE_KEYS, "line_no", "line")
        .withColumn("words", words)
        .select(
            *LINE_KEYS, "line_no",
            F.transform("words", lambda w: F.rtrim(w)).alias("names"),
            starts.alias("starts"),
        )
    )


def layout_columns(layouts: DataFrame) -> DataFrame:
    """One row per header and column: position (1-based), name, start and
    width (null for the last column, which runs to the end of the line)."""
    zipped = F.arrays_zip(F.col("names").alias("name"), F.col("starts").alias("start"))
    exploded = layouts.select(*LINE_KEYS, "line_no", "starts", F.posexplode(zipped).alias("i", "c"))
    return exploded.select(
        *LINE_KEYS, "line_no",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"),
        F.col("c.start").cast("int").alias("start"),
        (F.get(F.col("starts"), F.col("i") + 1) - F.col("c.start")).cast("int").alias("width"),
    )


def _field_span(name: str) -> Column:
    """Where a named field lies in lines under this header: ``(start,
    length)`` with a 0-based start, or null when the header lacks it. The last
    field has no length: it runs to the end of the line."""
    lowered = F.transform("names", lambda n: F.lower(n))
    idx = F.array_position(lowered, name).cast("int")  # 1-based, 0 when absent
    start = F.get(F.col("starts"), idx - 1)
    length = F.get(F.col("starts"), idx) - start
    return F.when(idx > 0, F.struct(start.alias("start"), length.alias("length")))


def _member_headers(lines: DataFrame, fields=FIELDS) -> DataFrame:
    """One row per member: its headers as an array sorted by line number,
    each with the span of every wanted field worked out once per header."""
    layouts = header_layouts(lines).withColumn(
        "spans", F.struct(*[_field_span(f).alias(f) for f in fields])
    )
    return layouts.groupBy(*LINE_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "spans", "names", "starts"))).alias("headers")
    )


def data_lines(lines: DataFrame, fields=FIELDS) -> DataFrame:
    """Data lines with the header that governs each:
    ``archive, member, line_no, line, header`` where ``header`` is the
    struct ``(line_no, spans, names, starts)`` of the nearest header above.
    Lines before a member's first header, comments and blank lines are
    dropped."""
    data = lines.filter(is_data_like("line")).select(*LINE_KEYS, "line_no", "line")
    joined = data.join(_member_headers(lines, fields), list(LINE_KEYS))
    governing = F.filter("headers", lambda h: h["line_no"] < F.col("line_no"))
    return (
        joined.withColumn("header", F.get(governing, F.size(governing) - 1))
        .filter(F.col("header").isNotNull())
        .drop("headers")
    )


def _field(name: str) -> Column:
    span = F.col("header.spans")[name]
    text = F.btrim(F.substring("line", span["start"] + 1, F.coalesce(span["length"], F.length("line"))), F.lit(" \t"))
    return F.when(span.isNotNull(), F.nullif(text, F.lit(""))).alias(name)


def slice_fields(governed: DataFrame, fields=FIELDS, keep=("archive", "member", "line_no")) -> DataFrame:
    """Cut each governed data line into the named fields (lower-cased header
    names); a column the header lacks is null, an empty field is null."""
    return governed.select(*keep, *[_field(f) for f in fields])


def scan(lines: DataFrame, fields=FIELDS) -> DataFrame:
    """Lines to named string fields: ``archive, member, line_no`` + fields."""
    return slice_fields(data_lines(lines, fields), fields)


def orphaned_lines(lines: DataFrame) -> DataFrame:
    """Data-like lines that no header of their member precedes, with the
    member's ``first_header``, null if it has none. One aggregate per member
    finds the first header, so lines aren't joined to lines."""
    first = lines.groupBy(*LINE_KEYS).agg(
        F.min(F.when(is_header("line"), F.col("line_no"))).alias("first_header")
    )
    data = lines.filter(is_data_like("line")).select(*LINE_KEYS, "line_no", "line")
    return data.join(first, list(LINE_KEYS)).filter("first_header is null or line_no < first_header")


def headerless_members(lines: DataFrame) -> DataFrame:
    """Members with data-like lines that no header precedes: number of such
    lines, whether the member has a header at all, and the first one."""
    return orphaned_lines(lines).groupBy(*LINE_KEYS).agg(
        F.count("*").alias("orphaned"),
        F.max(F.col("first_header").isNotNull()).alias("has_header"),
        F.min("line_no").alias("first_orphan"),
    )


def recovered_lines(lines: DataFrame, least: float = 0.9) -> DataFrame:
    """Fields of data lines that no header governs, cut by the known layout
    that fits most of their member's such lines.

    A layout fits a line if it gives a time, a station and at least one
    temperature, and nothing else where a temperature should be. A member is
    doubtful if its best layout fits fewer than ``least`` of the lines, or if
    another fits as many and gives other fields; its lines then have null fields
    and ``recovered`` is false. Only members named as monthly files count.
    """
    # Distinct layouts are few: they follow changes of the format, not the number of files.
    spans = F.struct(*[_field_span(f).alias(f) for f in FIELDS])
    layouts = header_layouts(lines).select(spans.alias("spans")).distinct().agg(F.collect_list("spans")).scalar()
    orphans = orphaned_lines(lines.filter(is_exact_month_file("member"))).select(*LINE_KEYS, "line_no", "line")
    tried = slice_fields(
        orphans.withColumn("spans", F.explode_outer(layouts)).withColumn("header", F.struct("spans")),
        keep=(*LINE_KEYS, "line_no", "spans"),
    )
    temperatures = [F.col("tx_dryb_10"), F.col("tn_dryb_10")]
    readable = [text.isNull() | parse_temperature(text).isNotNull() for text in temperatures]
    fits = parse_reading_time("dtg").isNotNull() & F.col("location").isNotNull() & readable[0] & readable[1] & F.coalesce(*temperatures).isNotNull()
    # Equal sums over all lines mean equal fields, in whatever order the lines come.
    fields = F.sum(F.xxhash64("line_no", F.struct(*FIELDS)).cast("decimal(38,0)"))
    scores = tried.groupBy(*LINE_KEYS, "spans").agg(
        F.count("*").alias("orphans"), F.count_if(fits).alias("fitting"), fields.alias("fields")
    )
    best = scores.groupBy(*LINE_KEYS).agg(
        F.max("orphans").alias("orphans"), F.max(F.struct("fitting", "fields", "spans")).alias("best"),
        F.collect_list(F.struct("fitting", "fields")).alias("all"),
    )
    same = F.forall("all", lambda other: (other["fitting"] < F.col("best.fitting")) | (other["fields"] == F.col("best.fields")))
    chosen = best.select(
        *LINE_KEYS, ((F.col("best.fitting") >= least * F.col("orphans")) & same).alias("recovered"), F.col("best.spans").alias("spans")
    )
    governed = orphans.join(chosen, list(LINE_KEYS)).withColumn("header", F.struct(F.when(F.col("recovered"), F.col("spans")).alias("spans")))
    return slice_fields(governed, keep=(*LINE_KEYS, "line_no", "recovered"))


def layout_catalog(lines: DataFrame) -> DataFrame:
    """Distinct layouts (``NAME:start`` pairs) with how many headers and
    members use each and how many data lines each governs."""
    def layout_text(names: Column, starts: Column) -> Column:
        pairs = F.transform(F.arrays_zip(names.alias("n"), starts.alias("s")),
                            lambda p: F.concat(p["n"], F.lit(":"), p["s"].cast("string")))
        return F.array_join(pairs, " ")

    headers = header_layouts(lines).select(
        *LINE_KEYS, layout_text(F.col("names"), F.col("starts")).alias("layout"), F.col("names").alias("column_names")
    )
    usage = headers.groupBy("layout").agg(
        F.first("column_names").alias("column_names"),
        F.count("*").alias("headers"),
        F.count_distinct(*LINE_KEYS).alias("members"),
    )
    governed = data_lines(lines).select(
        layout_text(F.col("header.names"), F.col("header.starts")).alias("layout")
    )
    counts = governed.groupBy("layout").agg(F.count("*").alias("data_lines"))
    return usage.join(counts, "layout", "left").select(
        "layout", "column_names", "headers", "members",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
    )
