"""hireflow: load, protect and report on hiring records with Spark.

The library keeps three tables -- a fact table of hires and two dimension
tables (departments, jobs) -- and offers distributed jobs to append CSV
uploads to them, back them up to Avro and restore them, report hires per
quarter and per department, audit data quality, and follow uploads as a
stream.  Every job is a lazy DataFrame plan; nothing but small scalars ever
reaches the Spark driver.
"""

from hireflow.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, TABLE_SCHEMAS

__all__ = ["DEPARTMENTS", "HIRED_EMPLOYEES", "JOBS", "TABLE_SCHEMAS"]
