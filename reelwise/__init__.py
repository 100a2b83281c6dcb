"""Rating analytics and baseline recommenders on Apache Spark.

``functions`` contains column expressions, ``sources`` readers and storage, ``operators`` and
``models`` reusable DataFrame transformations, ``plans`` the batch jobs built from them, and
``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
