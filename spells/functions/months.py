"""Inclusive ranges of file months, written ``YYYYMM``.

A range is checked on the driver (it is two numbers) and turned into a filter
on plain ``year`` and ``month`` columns, the form Spark pushes into Parquet
scans and uses to prune ``year=/month=`` partition folders.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH = re.compile(r"^\d{6}$")


def parse_month(code: str | int) -> tuple[int, int]:
    """``'200308'`` or ``200308`` to ``(2003, 8)``; raises on anything else."""
    text = str(code).strip()
    if not _MONTH.match(text):
        raise ValueError(f"month must be written YYYYMM, got {code!r}")
    year, month = int(text[:4]), int(text[4:])
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range in {code!r}")
    return year, month


@dataclass(frozen=True)
class MonthRange:
    """Inclusive range of months; either end may be open (None)."""

    first: tuple[int, int] | None = None
    last: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"reversed month range: {self.first} after {self.last}")

    @classmethod
    def of(cls, first: str | int | None = None, last: str | int | None = None) -> "MonthRange":
        """From ``YYYYMM`` codes; None leaves that end open."""
        return cls(
            parse_month(first) if first is not None else None,
            parse_month(last) if last is not None else None,
        )

    @classmethod
    def of_years(
        cls,
        start_year: int | None,
        end_year: int | None,
        start_month: int = 1,
        end_month: int = 12,
    ) -> "MonthRange":
        """From years and months; months default to January and December."""
        for m in (start_month, end_month):
            if not 1 <= m <= 12:
                raise ValueError(f"month out of range: {m}")
        return cls(
            (start_year, start_month) if start_year is not None else None,
            (end_year, end_month) if end_year is not None else None,
        )

    def predicate(self, year: str = "year", month: str = "month") -> Column:
        """Filter on integer year and month columns, in a form Parquet
        pushdown and partition pruning understand."""
        y, m = F.col(year), F.col(month)
        cond = F.lit(True)
        if self.first:
            fy, fm = self.first
            cond = cond & ((y > fy) | ((y == fy) & (m >= fm)))
        if self.last:
            ly, lm = self.last
            cond = cond & ((y < ly) | ((y == ly) & (m <= lm)))
        return cond

    def code_predicate(self, code: Column) -> Column:
        """Filter on ``YYYYMM`` text, for month codes found in file names."""
        cond = code.rlike(r"^\d{6}$") & F.substring(code, 5, 2).cast("int").between(1, 12)
        if self.first:
            cond = cond & (code >= F.lit("%04d%02d" % self.first))
        if self.last:
            cond = cond & (code <= F.lit("%04d%02d" % self.last))
        return cond

    def name_predicate(self, name: str, prefix: str) -> Column:
        """Filter on names made of ``prefix`` and a month. It compares the name
        itself with both ends, so Parquet skips row groups by it."""
        cond = F.lit(True)
        if self.first:
            cond = cond & (F.col(name) >= prefix + "%04d%02d" % self.first)
        if self.last:
            # White space may follow the month; it sorts before this sign.
            cond = cond & (F.col(name) <= prefix + "%04d%02d~" % self.last)
        return cond
