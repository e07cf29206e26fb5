"""Teacher workload allocation and capacity analysis on Spark.

From landed class-register and staff-roster tables, the package splits each
register's weekly classes among its teachers, totals each teacher's load for
an academic period, places teachers by campus, sector and posting, and
reports spare capacity against load baselines, as composable DataFrame
operations that Catalyst plans as a whole.
"""
