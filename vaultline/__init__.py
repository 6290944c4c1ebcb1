"""vaultline: Data Vault 2.0 warehouse operators and loads on Spark DataFrames.

The package turns change feeds (or TPC-H-shaped source tables) into a
history-keeping warehouse: staged and hashed copies, hubs, links,
change-detected satellites, effectivity intervals, point-in-time tables,
star-schema marts and column checks.  Every operator is a function of
DataFrames and column names that returns a DataFrame, built from Spark's
built-in expressions so that Catalyst plans the work and Tungsten runs it.

Layout:

* ``functions``  column expressions: hashing, dates, flag parsing
* ``sources``    declared schemas, feed readers and the table store
* ``operators``  generic vault, temporal, mart, merge and check operators
* ``plans``      the customer/order warehouse composed from the operators,
                 and one job per published result
* ``streaming``  the order hub, link and status history kept from a
                 landing folder read as a stream
"""

LOW_DATE = "1900-01-01"
HIGH_DATE = "9999-12-31"
