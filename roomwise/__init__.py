"""roomwise: set-based analytics and batch jobs for study-room booking data on PySpark.

Every job takes DataFrames (or a folder of table exports) and returns DataFrames.
Reports, admission of booking requests, attendance processing, cleansing and
table maintenance are all expressed with the DataFrame API so Catalyst plans
them and the work is partitioned across the cluster.
"""

from roomwise.model import Policy, Tables

__all__ = ["Policy", "Tables"]
