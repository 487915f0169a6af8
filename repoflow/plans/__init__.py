"""Complete jobs over a folder of landed tables: ``job(spark, folder) -> DataFrame``.

Each job reads what it needs with declared schemas, composes operators from
``repoflow.operators`` and returns a DataFrame; jobs that produce a table also write it (see
their ``out`` parameter).
"""
