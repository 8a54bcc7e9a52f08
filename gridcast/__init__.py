"""gridcast: electricity demand forecasting for many metered feeders on Spark.

The library ingests raw service responses and landed readings, reduces them to
current series, derives calendar, lag and window features, splits series by
time, fits per-feeder models (baselines, ridge and lasso regressions, ARIMA and
small neural networks) and scores their forecasts.  Every step is a Spark job
over DataFrames keyed by feeder (or zone), so the work spreads across a cluster
with the number of series.

Python code that runs inside Spark tasks (model kernels in ``applyInPandas``)
comes from the package itself, which each job ships to the executors once per
application (`gridcast.session.ship_package`), so executors need no installed
copy.
"""

from __future__ import annotations

__all__ = ["__version__"]
__version__ = "0.1.0"
