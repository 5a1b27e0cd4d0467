"""velostat: audit, clean and report on bike-share trip tables with Spark.

The library is a set of lazy DataFrame transformations built from Spark's
own functions, so one code path serves a laptop session and a cluster:

* ``sources``    reading trip tables and delivered CSV trip files, writing reports
* ``functions``  shared column expressions (durations, seasons, labels, exact rounding)
* ``operators``  the audit checks, the cleaning steps, the reports and the feed merge
* ``streaming``  Structured Streaming jobs over the live ride-message feed
* ``plans``      runnable jobs that read the trip tables and return a result
"""

__version__ = "0.1.0"
