"""outlay: corporate-spend analytics on Spark.

The package ingests card transactions and recurring subscription charges,
runs a cashback A/B experiment (arm assignment, sample-size planning and
interim decisions), flags unusually large payments against each merchant's
history and reports spend under company, department and date filters.

Every operator is a function from DataFrames to a DataFrame built on the
public PySpark API; jobs that write tables live in ``outlay.plans`` and
streaming jobs in ``outlay.streaming``.
"""

__all__ = ["schemas"]
