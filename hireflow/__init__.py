"""Hiring-data analytics on Spark.

Loads headerless CSV deliveries of departments, jobs and hires into tables,
quarantines the rows that break the tables' rules, and reports on the loaded
hires (per quarter, per department, above-mean hiring, quality checks,
history and streaming variants). Every job is a DataFrame plan: the work runs
on the executors and only small, bounded results ever reach the driver.
"""

__version__ = "0.1.0"
