"""haulmetrics: daily demand and supply metrics for an on-demand goods-delivery marketplace.

Everything is expressed as lazy Spark DataFrame plans:

* ``sources``    typed readers for the marketplace tables, CSV exports and JDBC stores
* ``functions``  column helpers (day bounds, zone-free time arithmetic, rounding, checked broadcasts)
* ``operators``  relations and metrics (orders of a day, completions, fares, logins, app events)
* ``plans``      whole reports and audits assembled from operators
* ``layers``     raw -> staging -> curated loads driven by per-entity table contracts
* ``sinks``      history tables, CSV export, versioned and changelog tables, JDBC writes
* ``streaming``  Structured Streaming jobs with checkpointed state

Run the scheduled jobs with ``python -m haulmetrics`` (see ``__main__.py``).
"""

__all__ = ["config", "session"]
