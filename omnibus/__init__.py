"""omnibus: bus-operations analytics on Spark.

Timetables, operating plans, GPS pings, trip logs and fleet registries are
read as DataFrames; every analysis is a DataFrame-to-DataFrame function that
Spark plans and runs at cluster scale.
"""

__version__ = "0.1.0"
