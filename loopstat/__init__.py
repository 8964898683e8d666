"""loopstat: freeway loop-detector analytics on Spark DataFrames.

Raw 20-second detector readings are rolled up into five-minute station buckets
and answered from there: volumes, travel times, corridor trips, routes along the
station chain, data-quality reports, milepost corrections and streaming upkeep.
Every job is a function from DataFrames to a DataFrame; only ``loopstat.sources``
reads or writes storage.
"""

__version__ = "0.1.0"
