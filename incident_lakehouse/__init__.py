"""Incident lakehouse: a PySpark warehouse for security incidents.

Three CSV feeds (incidents, financial impact, stock-market impact) are loaded
into Bronze, cleaned into typed Silver tables, modelled as a Gold star schema
(six dimensions and one fact) and flattened into a reporting view that the
analyses in :mod:`incident_lakehouse.plans.analytics` read.

Layout:

* ``functions``  column expressions: cleaning, parsing, bands, calendar parts.
* ``sources``    readers for the feeds, CSV files and storage notices.
* ``operators``  generic DataFrame building blocks: dense surrogate keys,
  size-checked lookups, KPI measures, latest-version selection.
* ``plans``      the warehouse jobs: Bronze, Silver, Gold, reporting, analyses.
* ``streaming``  Structured Streaming jobs: file ingestion with an audit log,
  continuous Silver and running KPIs.
* ``jobs``       one entry point per published query, taking
  ``(spark, data_root)``.
"""

__version__ = "0.1.0"
