"""Ready jobs: each reads the input tables from a folder and returns the job's result.

Every job is a function ``(spark, data_dir) -> DataFrame``. Where the result can be stated in
plain SQL, a constant ``<NAME>_SQL`` beside the job states it over the same tables.
"""
