"""tapeworks: Spark jobs for fixed-length mainframe tape extracts.

Reads EBCDIC record tables in parallel, rebuilds parent keys from record
order, validates tables with stop-or-warn contracts, profiles data quality and
publishes curated oil production, lease operator and well tables with their
reporting views.
"""

__version__ = "0.1.0"
