"""meshlake: a PySpark library for a data-contract catalog and the pipelines its contracts describe.

The library loads product and contract documents into catalog tables, attributes warehouse reads to
the contracts that publish the tables read, keeps a day-partitioned usage table current with upserts,
and builds the demand-count and listing-log pipelines the contracts declare, in batch and streaming form.

Every operator is a function from DataFrames to a DataFrame; reads and writes live at the edges
(``meshlake.sources`` and ``meshlake.plans``). Clocks are passed in as ``as_of`` / ``run_ts`` arguments.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
