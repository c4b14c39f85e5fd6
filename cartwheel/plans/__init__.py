"""Jobs: each reads the application tables from a folder and returns a DataFrame.

Every job is a function ``job(spark, data_dir, **params)``.  Jobs whose purpose includes
storing a table write it under the session's work folder (``spark.checkpoint.dir``) and
return the stored table, which also cuts the lineage for whoever reads it next.
"""
