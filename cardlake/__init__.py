"""cardlake: a Spark-native warehouse for card transactions and loan applications.

The package reads the raw feeds (branches, card holders, card transactions, loan
applications, contact-detail edits and console lookup requests), cleans them into
keyed tables, checks their quality, and answers the console, dashboard and
analytics questions as lazy DataFrame plans that Spark optimises and runs.

Layout:

- ``functions``: column expressions (name casing, phone and date formatting,
  validation of edit values, money sums).
- ``operators``: reusable DataFrame operators (key resolution with quarantine,
  bounded broadcast joins, top-k, connected components).
- ``sources``: readers and writers (Parquet/JSON feeds, HTTP JSON, JDBC, clustered
  table layout).
- ``plans``: the jobs themselves, each a function from DataFrames to a DataFrame,
  plus a ``run_*`` wrapper that builds the inputs from a folder of feeds.
- ``streaming``: Structured Streaming versions of the loads and aggregates.
"""

__version__ = "0.1.0"
