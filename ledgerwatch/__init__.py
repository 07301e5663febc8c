"""Transaction-risk screening for bank ledgers, written as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - declared schemas, readers that check them, and the table store
* ``functions`` - column expressions shared by the jobs (country tests, UTC calendar parts, exact sums)
* ``operators`` - reusable distributed building blocks (per-user timelines, rules, statistics, models)
* ``plans``     - the screening and reporting jobs, one function per job
* ``streaming`` - Structured Streaming versions of the ingest, enrichment and alerting jobs
"""

__version__ = "0.1.0"
