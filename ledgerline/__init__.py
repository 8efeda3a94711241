"""ledgerline: personal-finance transaction analytics as Spark DataFrame jobs.

The package ingests bank-feed deliveries, hand-typed entries, review
spreadsheets and statement downloads, keeps a ledger with reviewers'
corrections laid over it, predicts spending categories from the nearest
labelled descriptions, rebuilds daily balance histories and produces the
spending, balance and data-quality reports built on them.

Layout:

* ``functions``  column expressions (parsing, edit distance, keys)
* ``sources``    readers for the input tables and the versioned table store
* ``operators``  reusable DataFrame operators (keyed merges, ordering,
                 overlays, repeat groups, calendars)
* ``plans``      the jobs: feed ingestion, ledger, reviews, categorisation,
                 balances, statements, reports and whole refresh runs
* ``streaming``  the continuous feed sync
"""

__version__ = "0.1.0"
