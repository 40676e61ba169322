"""Named queries: functions of ``(spark, data_dir)`` over the tables in `arrivalcast.sources.warehouse`.

Queries only select tables and settings; the logic is in the operators, models, plans and streams. Queries that
write data use scratch space and return the result read back from it.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the queries that SQL can express. The
library never runs that SQL. It is an independent reference implementation that the tests compare results against.
"""
