"""Built-in jobs that run on a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

`strandloom.plans.warehouse` describes the input tables. Jobs that persist files or tables take the output directory
as `root`, which defaults to a new directory under the cluster's checkpoint directory.
"""
