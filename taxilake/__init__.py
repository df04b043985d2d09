"""taxilake: a Spark-native warehouse for raw taxi trip deliveries.

The package turns position-bound, all-text trip lines into a tested star
schema: bronze landing tables with audit columns, typed and repaired silver
trips, minute, zone, vendor and payment dimensions, a trip fact with gap-free
ids, declarative data-quality suites and the reports built on the star.

Layout:

* ``functions``  column expressions (parsing, keys, calendar, code maps)
* ``operators``  generic DataFrame transforms (conform, clean, ids, quality,
  star joins, summaries)
* ``sources``    raw layouts, readers and the table sink
* ``plans``      the taxi pipeline composed from the operators, and its jobs
* ``streaming``  Structured Streaming variants of the loads
"""

from taxilake.session import configure_session, state_root

__all__ = ["configure_session", "state_root"]
