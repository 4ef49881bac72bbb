"""strideline: wearable and training time-series analytics on Apache Spark.

The package turns raw ring, watch, scale and workout exports for a cohort of
subjects into typed staging tables, daily marts, regime-aware baselines,
rolling training-load features and a set of time-series statistics
(stationarity tests, kernel change-point detection, detection latency and
permutation tests).  Every operator is a ``DataFrame -> DataFrame`` function
keyed by ``subject_id`` so one Spark job serves any number of subjects.

Layout:

* ``sources``    -- readers for raw tables, landed API pages and XML exports,
                    plus sinks (snapshots, marts, CSV results).
* ``functions``  -- small ``Column`` helpers shared by the operators.
* ``operators``  -- staging, daily, regime, telemetry, load and statistics
                    operators.
* ``plans``      -- jobs of ``(spark, data_dir)`` that read the raw tables,
                    compose the operators and write the published results.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
