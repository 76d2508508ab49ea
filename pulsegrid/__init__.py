"""pulsegrid: monitoring and alerting jobs for machine and network metric feeds on Spark.

The library turns raw CPU and traffic report lines (or typed samples) into alerts,
running peaks and windowed statistics. Every job is a DataFrame-to-DataFrame plan
that runs the same way on stored history and, where the job is incremental, on
Structured Streaming sources.

Subpackages:

* ``functions`` - column expressions: line rules, time arithmetic, rates, text rendering.
* ``sources``   - table readers with declared schemas, for batch and streaming.
* ``operators`` - windowing, distributed prefix scans, event-time replay, lateness,
  sessions, count windows and user-defined window functions.
* ``plans``     - the named monitoring jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental versions of the jobs with checkpoints and keyed sinks.
"""

__version__ = "0.1.0"
