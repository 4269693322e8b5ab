"""wordcell: word counting over mixed Chinese/Latin text and versioned wide-column
cell tables, built on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (text normalisation, token grammar, byte helpers)
* ``sources``   - readers for warehouse tables, text files and file listings
* ``sinks``     - text and cell-table writers
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - end-to-end jobs over a warehouse folder of Parquet tables
* ``streaming`` - Structured Streaming versions of the word count, upsert and index jobs
"""

__version__ = "0.1.0"
