"""Retail sales and truck fleet analytics on Spark.

Raw sales (CSV), customers (JSON Lines) and truck telemetry (XML) are landed
as Bronze tables, deduplicated, typed and enriched into Silver, and
summarised into Gold reports with single-file CSV extracts for BI tools.  GPS
messages from a broker feed a Structured Streaming job that keeps fleet KPIs
per zone and 30-second window.

Packages:

* ``functions`` — column expressions: strict parsers, exact rounding, fleet rules.
* ``operators`` — DataFrame → DataFrame steps: dedup, cleaning, reports, window KPIs.
* ``sources`` — readers and writers: CSV, JSON, XML, table store, extracts, broker.
* ``streaming`` — GPS decoding and the live KPI job.
* ``plans`` — complete jobs over a folder of raw tables.
"""

__version__ = "0.1.0"
