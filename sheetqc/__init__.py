"""Spark-native data-quality engine for hand-filled tabular logsheets.

The package cleans raw sheets, cuts them off at a date and carries the cut-off
to child sheets, checks every cell against a declared schema and against row,
cross-sheet and lookup rules, gathers the findings in one violations table and
turns that table into a readable report and repaired copies of the sheets.

Every operator is a DataFrame transformation built from Spark's own functions:

- ``sheetqc.functions``  column expressions (stripping, missing tokens, parsers)
- ``sheetqc.sources``    table layout, CSV scans and sinks, the column catalogue
- ``sheetqc.operators``  cleaning, masking, schema checks, rules, lookups, repairs
- ``sheetqc.plans``      whole jobs composed from the operators
- ``sheetqc.streaming``  Structured Streaming variants of the row checks and cascade
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
