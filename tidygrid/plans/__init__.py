"""Batch jobs and queries, in pipeline order.

    landing       inventory of received workbooks and their contents
    extraction    conversion of sheets to tidy rows, and reports on dropped data
    staging       validation and deduplication of extracted rows
    loading       dimension and fact loads
    maintenance   backup, repair, and publishing to a database
    audits        constraint and plausibility checks on the stored warehouse
    reports       generation, sales and capacity
    learning      clustering, forecasting and classification

Every query is a function of `(spark, data)` that returns a DataFrame. Jobs that write take the
output path as a third argument, which defaults to a new directory under `spark.checkpoint.dir`.
"""
