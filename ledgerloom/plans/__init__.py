"""Batch jobs composed from the operators.

Each module has pure transformations (DataFrame in, DataFrame out) and
``run_*`` jobs that take ``(spark, root)``, where ``root`` is the folder
holding the input tables, read them, write the job's files and return the
result as a DataFrame.
"""
