"""kasira: a Spark-native retail-banking warehouse and analytics library.

Raw extracts of a bank's branches, channels, calendar, customers, accounts,
transactions, fraud labels, churn file and transaction feed are turned into a
typed, deduplicated and integrity-checked star schema, and reported on with
built-in DataFrame operations, so the same code runs on a laptop or a cluster.

Subpackages:

* ``sources``   - declared staging schemas, extract readers, CSV/JDBC I/O and
                  atomic publishing of versioned tables.
* ``functions`` - Column -> Column helpers: parsing, flags, calendar parts,
                  business classifications and codes.
* ``operators`` - DataFrame -> DataFrame building blocks: file-order
                  deduplication, distributed ranking and running aggregates,
                  range windows, upserts, integrity checks, graph components.
* ``plans``     - the table builds, reports, checks and models.
* ``streaming`` - Structured Streaming versions of the incremental loads.
* ``jobs``      - one entry point per job taking ``(spark, extract_root)``.
"""

__version__ = "0.1.0"
