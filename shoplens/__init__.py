"""shoplens: local shop search, recommendation and catalogue upkeep as Spark jobs.

The package answers whole tables (or streams) of search requests in one job, trains and
applies the recall and click models with MLlib, validates and applies bulk catalogue
changes, and keeps a denormalised search-document table current from a change log.

Layout:

* ``sources``   typed reads and writes of the catalogue tables, rating and feature files
* ``functions`` column expressions: geography, text folding, digests, id lists
* ``operators`` DataFrame -> DataFrame building blocks (analysis, relevance, search, ...)
* ``plans``     runnable jobs that read a table folder and compose operators
* ``streaming`` Structured Streaming jobs for the change log and the request log
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
