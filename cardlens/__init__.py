"""cardlens: analytics over large tables of labelled card transactions, on Spark.

Every operator is a function from DataFrame (plus parameters) to DataFrame. Column roles
(row id, label, amount, time, feature prefix) default to the card feed's names and can be
overridden through :class:`cardlens.schema.Roles`.

Subpackages:

* ``functions``  - column expressions: missing values, labels, money, display formats, CSV cells
* ``operators``  - filters, projections, aggregates, quantiles, distributions, correlation,
  sampling, duplicates, profiles and the fraud classifier
* ``sources``    - inbox CSV lines, zipped archives, the versioned Parquet table store, CSV export
* ``plans``      - multi-step jobs: ingest and verify, dataset summaries, reports, full EDA
* ``streaming``  - continuous ingest of inbox files and archives, running class counts
* ``jobs``       - one function per named query, taking ``(spark, tables_folder)``
"""

from cardlens.schema import Roles, DEFAULT_ROLES

__all__ = ["Roles", "DEFAULT_ROLES"]
