"""Named jobs over a folder of tables.

Each job takes ``(spark, tables)``, where ``tables`` is the folder holding the
Parquet tables, and returns a DataFrame. Jobs read the tables, apply
operators, and write only where their purpose is to write (loads, streams).
"""
