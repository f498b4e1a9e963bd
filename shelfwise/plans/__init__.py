"""Jobs over a folder of retail tables.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
files, plus keyword parameters with the documented defaults, and returns a
DataFrame.  Jobs that write (loads, marts, exports, models) put their tables
below the session's shared work folder (``spark.checkpoint.dir``) unless a
target path is given, and return what they wrote, read back.
"""
