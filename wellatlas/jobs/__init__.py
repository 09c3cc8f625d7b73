"""Runnable jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``. Rerunning with the same directory overwrites the
job's files and updates its existing tables. If it is omitted, the job uses a new directory under
``spark.checkpoint.dir``.
"""
