"""crawlkit: bulk ingestion from paginated, rate-limited JSON APIs on Apache Spark.

The library plans requests from an issue backlog across a pool of access tokens,
fetches pages on executors, parses the bodies into typed rows, settles each batch
of responses into new queue, issue and history tables, and reports on the crawl.

Layout:

* ``crawlkit.functions``  column expressions shared by many operators
* ``crawlkit.sources``    typed table scans, the versioned table store, transports
* ``crawlkit.operators``  DataFrame -> DataFrame operators
* ``crawlkit.plans``      jobs of ``(spark, folder)`` that read tables and run operators
* ``crawlkit.streaming``  Structured Streaming forms of the jobs
"""

from crawlkit import settings

__all__ = ["settings"]
