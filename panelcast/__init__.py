"""Segmented daily demand forecasting on Spark.

A daily sales panel is cleaned, turned into lag and rolling-mean features,
scored with one linear model per segment and rolled forward recursively.
Models are trained, backtested and published per segment as Spark jobs.

Subpackages:

* ``sources``    reading and writing tables (Parquet, ORC, JSON, CSV), run settings
* ``functions``  column expressions: calendars, run labels, linear predictions
* ``operators``  panel cleaning, features, registry, scoring, forecasting, training
* ``streaming``  Structured Streaming jobs over point-of-sale lines
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
"""

import sys

from pyspark import cloudpickle

from panelcast.spec import FeatureSpec, PanelSpec

# Functions this package hands to executors (pandas functions, batch predictors)
# are pickled by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FeatureSpec", "PanelSpec"]
