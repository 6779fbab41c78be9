"""tagsmith: tag recommendation for Q&A questions as PySpark jobs.

A keyword-to-tag co-occurrence index is built from the history of tagged
questions and used to suggest the three best tags for each new title, over
whole tables and over the request topic as a stream.  ``tagsmith.plans``
holds the runnable jobs (``job(spark, data_dir) -> DataFrame``); the other
packages hold the column functions, operators, sources and streaming parts
they are made of.
"""
