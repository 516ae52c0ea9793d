"""feedpulse: product metrics, reports and anomaly alerts for a social app, on Spark.

The package turns two raw event tables -- feed actions (views and likes) and
messenger messages -- into the daily report metrics, 15-minute alert metrics,
rolling interquartile-range anomaly verdicts and published report and alert
tables a product team reads every morning and every quarter hour.

Layout:

* ``feedpulse.sources``   -- declared schemas, validated table loads, stream readers.
* ``feedpulse.functions`` -- column expressions: rounding, ratios, time buckets, labels.
* ``feedpulse.operators`` -- DataFrame -> DataFrame building blocks (daily, audience,
  segments, intraday, anomaly detector, day-over-day change, validation).
* ``feedpulse.plans``     -- runnable queries and jobs over a folder of tables.
* ``feedpulse.streaming`` -- Structured Streaming jobs for metrics and alerts.
"""

__version__ = "0.1.0"
