"""cinelake: a film-catalogue analytics library on Spark.

It loads tab-separated title dumps, joins alternative titles to title facts,
publishes the joined catalogue to a Parquet lake and a JDBC table, answers
catalogue and data-quality questions, exports reports as CSV, and follows a
stream of single votes to keep ratings reports current. Every job is a plan of
built-in DataFrame operations; Python runs inside tasks only where Spark has no
built-in for the semantics (Unicode normalisation).
"""
