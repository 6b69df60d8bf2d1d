"""Jobs: each reads the input tables of a source directory and returns a DataFrame.

A job's signature is ``(spark, source_dir, **parameters)``; parameters have
the defaults of the first delivery (as of 2024-07-01) and its reload.
"""
