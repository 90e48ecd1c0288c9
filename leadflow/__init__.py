"""leadflow: lead-conversion analytics, features, models and scoring on Apache Spark.

The package is organised by what each layer does:

* ``sources``   – reading the lead tables, validating uploaded lead files,
  writing snapshots and CSV exports;
* ``functions`` – column expressions: feature sets, risk factors, decisions;
* ``operators`` – DataFrame -> DataFrame building blocks: filters, reports,
  work lists, profiles, splits and metrics;
* ``models``    – Spark ML pipelines for the served scorer and the baselines;
* ``streaming`` – Structured Streaming jobs over the request and stage-change logs;
* ``plans``     – runnable jobs that take ``(spark, data_dir)`` and return a
  DataFrame, composed from the layers above.
"""

__version__ = "0.2.2"
