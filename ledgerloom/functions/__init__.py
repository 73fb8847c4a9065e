"""Column expressions used by the jobs; all evaluate inside Spark's JVM."""
