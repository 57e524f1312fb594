"""Read and write warehouse tables through any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from forecourt.session import stored

BATCH_KEY = ["stream_id", "batch_id"]


@dataclass(frozen=True)
class Warehouse:
    """A data source's format, options and table location template.

    The option `table_option` is set to `location`, with the name in place of `{table}`: `path` and `/data/{table}`
    for file formats, `dbtable` and `staging.{table}` for JDBC, or `table` for most cloud connectors.
    """

    location: str
    format: str = "parquet"
    table_option: str = "path"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options_for(self, table: str) -> dict[str, str]:
        return {
            **self.options,
            self.table_option: self.location.replace("{table}", table),
        }

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table."""
        return spark.read.format(self.format).options(**self._options_for(table)).load()

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Write a table, blocking until the write completes."""
        df.write.format(self.format).options(**self._options_for(table)).mode(
            mode
        ).save()


def copy_warehouse_table(
    spark: SparkSession, source: Warehouse, table: str, target: Warehouse | None = None
) -> DataFrame:
    """Overwrite `<table>_copy` with a table and return the copy, as a smoke test for reads and writes."""
    target = target or source
    target_table = f"{table}_copy"
    target.write(source.read(spark, table), target_table, "overwrite")
    return target.read(spark, target_table)


def load_warehouse_batch(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    stream_id: str,
    batch_id: int | Column,
) -> None:
    """Append one or more micro-batches, adding audit columns for the batch key and load time.

    The warehouse may not support rollback, so a replayed batch is appended again; the audit columns identify each load.
    """
    audit_columns = {
        "stream_id": lit(stream_id),
        "batch_id": lit(batch_id).cast("long"),
        "loaded_at": current_timestamp(),
    }
    warehouse.write(
        df.withColumns(audit_columns).select(
            *df.drop(*audit_columns).columns, *audit_columns
        ),
        table,
        "append",
    )


def deduplicate_replayed_batches(df: DataFrame) -> DataFrame:
    """Keep only the latest load of each batch appended by `load_warehouse_batch`, and drop the audit columns."""
    audit_columns = [*BATCH_KEY, "loaded_at"]
    latest_loads = df.groupBy(BATCH_KEY).agg(F.max("loaded_at").alias("loaded_at"))
    return df.join(stored(latest_loads, "last-loads"), audit_columns, "left_semi").drop(
        *audit_columns
    )
