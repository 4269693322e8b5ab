"""End-to-end jobs over a warehouse folder holding one Parquet file per table.

Each job takes ``(spark, root)`` plus keyword parameters and returns a DataFrame.
Jobs that write (text folders, cell tables) write to locations under the
session's checkpoint folder unless given one.
"""
