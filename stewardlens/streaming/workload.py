"""Streaming feeds built from the query history."""

from pyspark.sql import DataFrame, SparkSession

from stewardlens.operators import workload
from stewardlens.sources.relations import QUERY_HISTORY
from stewardlens.streaming.feed import AggregateFeed


class QueryActivity(AggregateFeed):
    """Tracks daily query count, duration and rows read per user for finished statements that mention `catalog`."""

    name = "query_activity"
    log = QUERY_HISTORY
    columns = {
        "user_name": "string",
        "query_count": "bigint",
        "total_duration_ms": "bigint",
        "total_rows_read": "bigint",
        "day": "date",
    }
    partition = "day"

    def __init__(self, spark: SparkSession, output: str, catalog: str):
        super().__init__(spark, output)
        self.catalog = catalog

    def select(self, df: DataFrame) -> DataFrame:
        return workload.get_statement_activity(df, self.catalog)

    def totals(self, df: DataFrame) -> DataFrame:
        return workload.aggregate_daily_activity(df)

    def read(self) -> DataFrame:
        return workload.format_activity_report(self.table.current())
