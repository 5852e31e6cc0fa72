"""Scheduled health jobs over the warehouse tables.

Each job takes a Spark session and the folder holding the tables
(``<table>.parquet``) and returns its result as a DataFrame.
"""
