"""feedlens: ingest, clean, decode and profile 15-minute news-event feeds on Spark.

Subpackages:

- ``functions``: column expressions that parse the feed's packed text fields.
- ``sources``: readers and writers for raw lines, archives, notices, listings and stores.
- ``operators``: DataFrame-to-DataFrame steps (ingest, repair, views, code book, profiles).
- ``plans``: whole jobs over a folder of tables, one function per report or table.
- ``streaming``: the same cleaning on file streams, with restart-safe live tables.
"""

__version__ = "0.1.0"
