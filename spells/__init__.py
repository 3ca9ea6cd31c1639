"""spells: find sustained weather episodes (heatwaves, coldwaves and custom
rules) in station time series with Spark DataFrames.

Subpackages:
    functions  column expressions: parsing, month ranges, episode rules
    sources    archives, text, fixed-width, CSV and Parquet landing
    operators  DataFrame-to-DataFrame steps: readings, runs, reports, quality
    plans      whole jobs from tables to results
    streaming  Structured Streaming versions of landing and detection
"""

from spells.functions.rules import COLDWAVE, HEATWAVE, Rule, Test, rule_by_name, rule_from_spec

__all__ = ["COLDWAVE", "HEATWAVE", "Rule", "Test", "rule_by_name", "rule_from_spec"]
