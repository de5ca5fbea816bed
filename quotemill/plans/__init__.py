"""Named queries that expose every operator and job in the library as a function of ``(spark, data_dir)``.

``data_dir`` contains the tables in ``schemas.TABLE_SCHEMAS``. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. ``sql/`` contains
the equivalent reference SQL that the tests compare results against.
"""
