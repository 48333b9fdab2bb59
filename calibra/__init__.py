"""calibra: conformal-prediction evaluation on Apache Spark.

The package turns labelled molecule record files, model-grid requests,
predictor output and p-value tables into splits, grids, conformal p-values
and validity / efficiency / miscalibration tables.  Every operator takes and
returns Spark DataFrames; nothing creates a session or sets a master except
``calibra.session.get_session``, which command-line use and tests call.

Layout:
    sources/    readers of landed tables, record files, predictor output, CSV
    functions/  column expressions (levels, regions, parameter text, records)
    operators/  DataFrame -> DataFrame operators (metrics, splits, grid, ...)
    sinks/      writers (CSV, record files, JSON)
    plans/      whole jobs and one function per named query, (spark, base)
    streaming/  Structured Streaming ingestion jobs
"""

__version__ = "0.1.0"
