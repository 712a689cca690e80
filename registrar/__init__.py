"""Spark jobs that turn captured pages of a public practitioner register into clean tables.

Modules:
- ``functions``: column rules (white space, licenses, names, URLs, postal codes) and
  the HTML tokenizer with the page expressions built on it.
- ``operators``: DataFrame -> DataFrame jobs (dedup, extraction, grading, routing,
  snapshots).
- ``sources``: the captured tables, CSV / JSON Lines / Parquet sinks, the snapshot store.
- ``plans``: ready-to-run queries and run jobs over a folder of captured tables.
- ``streaming``: Structured Streaming ingest of captures and index rows.
"""
