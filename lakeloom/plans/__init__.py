"""Built-in queries over a directory of extracts. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Queries that write use an isolated lakehouse or graph in the scratch directory, so they can run on any data without
touching production tables. Queries that can be expressed in SQL have a reference `.sql` file alongside them.
"""

from datetime import date

# Inclusive cutoff date for the initial load in queries that demonstrate incremental loading.
FIRST_LOAD_UNTIL = date(2024, 9, 30)
