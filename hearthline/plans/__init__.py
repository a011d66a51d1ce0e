"""Batch job entry points.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write output also take
``out_dir``, a warehouse directory that defaults to a new directory under ``spark.checkpoint.dir``. Rerunning a job
with the same ``out_dir`` resumes from the state stored there.
"""
