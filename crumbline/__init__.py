"""crumbline: Spark jobs for a bakery's sales exports, currency quotes, client messages and notes.

Every job is a plain function that takes and returns DataFrames (operators/) or a
SparkSession and paths (plans/). Column expressions live in functions/, readers and
writers in sources/, and continuous versions of the jobs in streaming/.
"""

__all__ = ["session", "schemas"]
