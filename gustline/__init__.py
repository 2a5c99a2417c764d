"""gustline: day-ahead wind-power forecasting and settlement analytics on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function. Jobs in
``gustline.plans`` read the input tables from a folder and compose the
operators; nothing is collected to the driver except parameters, models and
small summaries.
"""

__version__ = "0.1.0"
