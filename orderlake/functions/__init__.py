"""Column functions: expressions over ``pyspark.sql.functions`` that stay in the JVM."""

from orderlake.functions.dates import month_start, parse_timestamp, week_start
from orderlake.functions.text import title_case

__all__ = ["month_start", "parse_timestamp", "title_case", "week_start"]
