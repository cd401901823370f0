"""beatflow: train, compare, evaluate and serve multiclass classifiers over
fixed-width numeric signals (such as 187-sample ECG beats) with Spark.

The package is organised by role:

- ``sources``: readers with declared schemas for the beat tables, raw CSV text
  and the monitor message stream.
- ``functions``: column expressions (field parsing, hash buckets, linear and
  perceptron scoring, number formatting) that stay inside the JVM.
- ``operators``: DataFrame-to-DataFrame building blocks (validation, splits,
  metrics, statistics, MLlib model families, tuning, selection).
- ``plans``: whole batch jobs composed from the operators, each taking a
  session and the folder that holds the tables.
- ``streaming``: Structured Streaming jobs with checkpoints and restart-safe
  sinks.
"""

__version__ = "0.1.0"
