"""ledgerspark: billing, inventory and receivables processing on Apache Spark.

The package prices and posts invoices, bills, returns, payments and stock
adjustments in bulk, keeps stock and party balances in exact decimals, and
produces aging, statements, profit and loss, stock valuation and dashboard
figures. Everything is expressed as DataFrame operations so Catalyst plans it
and the work spreads over a cluster.

Layout:

* ``sources``    typed table reads, request intake, snapshot writes
* ``functions``  column helpers: money parsing, rounding, skew-safe windows
* ``operators``  DataFrame -> DataFrame building blocks (aging, pricing, ...)
* ``plans``      ready-made jobs taking ``(spark, root)``
* ``streaming``  Structured Streaming versions of intake and posting
"""

__version__ = "0.1.0"
