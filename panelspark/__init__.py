"""Panel time series on Spark: builds dashboard tables and map layers from daily public-health feeds.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``plans`` the batch jobs built from them, and ``streaming`` the jobs that update tables incrementally.
"""

__version__ = "0.1.0"
