"""raterlink: recommendation jobs over explicit ratings, written for Spark.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job and only small results (15 x 15 matrices, scalars) ever reach
the Spark driver.
"""

__version__ = "0.1.0"
