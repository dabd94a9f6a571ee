"""Jobs over a folder of tables: each reads what it needs and composes operators.

Every job takes ``(spark, base_dir, **parameters)`` and returns a lazy
``DataFrame``; jobs that write take their output folder as a parameter.
"""
