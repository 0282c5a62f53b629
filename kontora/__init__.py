"""kontora: a retail-bank star-schema warehouse built as Spark DataFrame jobs.

The package turns the operational tables of a bank (accounts, customers,
employees, locations and the transaction ledger) into a dimensional
warehouse -- a calendar, four dimensions and account facts -- and runs the
reports, audits and streaming monitors a data team builds on top of it.

Layout:

* ``sources``   -- declared source schemas, readers and the warehouse table store
* ``functions`` -- column expressions (calendar parts, text keys, money flows)
* ``operators`` -- reusable DataFrame operators (ledger measures, surrogate keys,
  checks, slowly changing dimensions, exact ranks, graph components)
* ``plans``     -- the jobs: dimension and fact loads, warehouse builds, reports
* ``streaming`` -- Structured Streaming jobs over the arriving ledger
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
