"""Incrementally load daily consumption, including late-arriving records and corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.times import month_start
from stewardlens.operators.usage import CONSUMPTION_KEY
from stewardlens.sources import files
from stewardlens.sources.incremental import AppendOnlyTable, MergedTable
from stewardlens.sources.reader import InputError
from stewardlens.sources.relations import BILLING_USAGE, text

BILLING_RECORDS = BILLING_USAGE.requiring("record_id", "ingestion_date")


def _aggregate_totals(*parts: DataFrame) -> DataFrame:
    return (
        union_by_name(*parts)
        .groupBy(*CONSUMPTION_KEY, "usage_month")
        .agg(
            F.sum("total_dbus").alias("total_dbus"),
            F.sum("record_count").alias("record_count"),
            F.max("last_run").alias("last_run"),
        )
    )


class DailyConsumption:
    """Incremental table `<output>/daily_consumption` with DBUs and record counts per day, SKU and product."""

    columns = {
        "usage_date": "date",
        **text("sku_name", "billing_origin_product"),
        "total_dbus": "decimal(38,6)",
        "record_count": "bigint",
        "last_run": "int",
        "usage_month": "date",
    }

    def __init__(self, spark: SparkSession, output: str):
        self.table = MergedTable(
            spark, files.join(output, "daily_consumption"), self.columns, "usage_month"
        )
        ledger_columns = {**BILLING_RECORDS.required, "ingestion_month": "date"}
        self.loaded = AppendOnlyTable(
            spark,
            files.join(output, "loaded_billing_records"),
            ledger_columns,
            "ingestion_month",
        )

    def _changed_days(self, records: DataFrame, batch_id: int) -> list[date]:
        """Return the ingestion dates whose records differ from those loaded by earlier batches.

        Matching IDs cancel out in the XOR digest. Two copies of a new record also cancel out, so row counts are
        compared as well.
        """
        combined_df = union_by_name(
            records, self.loaded.read().filter(F.col("batch_id") < batch_id)
        )
        agg_exprs = (
            "bit_xor(xxhash64(record_id)) AS digest",
            "sum(IF(batch_id IS NULL, 1, -1)) AS surplus",
            "any(record_id IS NULL) AS unnamed",
        )
        daily_stats = (
            combined_df.groupBy("ingestion_date").agg(*map(F.expr, agg_exprs)).collect()
        )
        if any(row.unnamed for row in daily_stats):
            raise InputError(
                f"{BILLING_RECORDS.name} has records without a record_id, which cannot be counted once"
            )
        return [row.ingestion_date for row in daily_stats if row.digest or row.surplus]

    def load(self, billing_usage: DataFrame, through: date | None = None) -> None:
        """Merge new records as the next batch, up to and including ingestion date `through`, if given.

        Records are deduplicated against a ledger of loaded records, so each counts once even if it arrives under
        an already loaded date. Only month partitions with new records are rewritten, and reruns are idempotent.
        """
        progress = self.table.resume()
        ingestion_date = F.col("ingestion_date")
        batch_id = progress.next_batch
        through = through or billing_usage.agg(F.max(ingestion_date)).first()[0]
        if through is None:
            return
        self.loaded.resume()
        records = billing_usage.filter(ingestion_date <= through).select(
            *BILLING_RECORDS.required
        )
        records = records.filter(
            ingestion_date.isin(self._changed_days(records, batch_id))
        )
        self.loaded.append_new(
            records.withColumn("ingestion_month", month_start(ingestion_date)),
            batch_id,
            ["record_id"],
        )

        # Includes any records written to the ledger by an interrupted attempt at the same batch.
        batch_df = (
            self.loaded.read()
            .filter(F.col("batch_id") == batch_id)
            .select(
                *CONSUMPTION_KEY,
                month_start(F.col("usage_date")).alias("usage_month"),
                F.col("usage_quantity").alias("total_dbus"),
                F.lit(1).alias("record_count"),
                F.lit(batch_id).alias("last_run"),
            )
        )
        watermark = max(through.isoformat(), progress.position or "")
        if watermark != progress.position or not batch_df.isEmpty():
            self.table.merge(
                _aggregate_totals(batch_df), _aggregate_totals, batch_id, watermark
            )

    def read(self) -> DataFrame:
        """Read the current table. `last_run` is the latest batch that added a record to the group."""
        return self.table.read().drop("usage_month")
