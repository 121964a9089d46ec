"""Marketplace warehouse jobs on Spark.

The package turns the raw tables of a tours marketplace (catalogs, bookings,
status logs, reviews, care tickets and change logs) into typed staging tables,
facts, dimensions, aggregates, lifecycle histories, metrics, data-quality
reports and masked samples.  Every job is a composition of built-in Spark
DataFrame operations, so Catalyst plans and distributes all of the work.

Layout:

* ``sources``   declared schemas, readers, writers and calendars
* ``functions`` column expressions shared by many jobs
* ``operators`` generic DataFrame operators (periods, runs, checks, sampling)
* ``plans``     the marketplace models built from those operators
* ``streaming`` incremental versions of the models over change streams
* ``jobs``      one function per published query, taking ``(spark, root)``
"""

__all__ = ["session"]
