"""pregao: equity-market analytics on Spark.

Raw market-data responses (screener pages, quote payloads, company-data
payloads) are parsed into typed tables, price history is refreshed
incrementally, and dashboard reports (period price changes, close series,
Graham fair value, Barsi ceiling price, dividend history) are computed as
DataFrame plans that Catalyst optimises and a cluster executes.

Layout:
    sources/    reading stored tables, parsing JSON payloads, CSV staging,
                the versioned table store
    functions/  column expressions (rounding, display text, periods)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the reports and the loading pipelines
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
