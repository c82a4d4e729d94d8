"""paysift: payroll export loading and single-department salary analytics on Spark.

Modules:

* :mod:`paysift.functions` - column expressions of the export text dialect;
* :mod:`paysift.sources` - line, Parquet and text sources and sinks;
* :mod:`paysift.operators` - generic group filters, maxima and line checks;
* :mod:`paysift.plans` - the salary query, the loaders and profile queries;
* :mod:`paysift.streaming` - continuous loads and incrementally maintained results;
* :mod:`paysift.jobs` - every query as a job over a folder of tables.
"""

__version__ = "0.1.0"
