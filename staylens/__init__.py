"""staylens: Spark-native analytics for short-term-rental listings.

The package turns a listings warehouse (listing, host, neighbourhood,
calendar_day, review) into neighbourhood market summaries and versioned
point-in-time feature datasets, validates them, trains and compares demand
classifiers with Spark MLlib, and scores validated requests in batch or as a
stream.

Layout:
    sources/    readers and writers (warehouse tables, files, feature store,
                run store, request log)
    functions/  column expressions (privacy, cleaning, JSON value rules)
    operators/  DataFrame-in, DataFrame-out operators
    plans/      end-to-end jobs that chain operators over stored tables
    streaming/  the Structured Streaming scoring job
"""

__all__ = ["__version__"]

__version__ = "0.3.0"
