"""indexguard: daily data-quality and reconciliation checks for equity-index and
corporate-action data, written as Spark DataFrame plans.

Layers:

* ``functions`` - column expressions (run-date arithmetic, null-safe comparisons, text).
* ``operators`` - reusable DataFrame operators (point-in-time attribute lookups,
  member universe, business-day shifts, latest-per-key, ordered gaps).
* ``sources`` - table readers, the corporate-action feed parser, status and
  violation sinks.
* ``plans`` - the checks themselves, grouped by suite, and the status report.
* ``streaming`` - Structured Streaming versions of the monitors and loaders.
* ``jobs`` - one callable per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.6.0"
