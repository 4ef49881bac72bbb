"""Per-series statistics evaluated inside Spark tasks.

The numerical kernels here are plain NumPy functions of one series; the Spark
operators in :mod:`strideline.operators.series` group the cohort's series with
``groupBy(...).applyInPandas`` so each task handles whole series, which are
bounded by the number of days a subject has data.
"""
