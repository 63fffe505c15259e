"""Transform report-style electricity spreadsheets into an audited star schema on Spark."""

__version__ = "0.1.0"
