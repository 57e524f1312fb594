"""Crawler run log and per-run audit metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, zeroifnull

from forecourt import schemas
from forecourt.functions.utc import SECOND, whole_periods_between
from forecourt.operators.outcomes import BAD_DATA, DELISTED, SCRAPED


def process_log(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Merge append-only start and end records into one row per run. Unfinished runs have a null `end_date`."""
    latest_ends = ends.groupBy("process_log_id").agg(F.max("end_date").alias("ended"))
    runs = starts.join(latest_ends, "process_log_id", "left")
    return runs.withColumn("end_date", coalesce("ended", "end_date")).select(
        schemas.PROCESS_LOG.names
    )


def run_audit(runs: DataFrame, ad_groups: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each run with its duration, registered group count and scrape attempt counts by outcome."""
    status = col("ad_status")
    group_counts = ad_groups.groupBy("process_log_id").agg(count("*").alias("n_groups"))
    attempt_counts = archive.groupBy(
        col("change_status_process_log_id").alias("process_log_id")
    ).agg(
        count("*").alias("n_attempts"),
        count_if(status == SCRAPED).alias("n_scraped"),
        count_if(status == DELISTED).alias("n_delisted"),
        count_if(status == BAD_DATA).alias("n_bad"),
    )
    count_columns = ("n_groups", "n_attempts", "n_scraped", "n_delisted", "n_bad")
    return (
        runs.join(group_counts, "process_log_id", "left")
        .join(attempt_counts, "process_log_id", "left")
        .select(
            *schemas.PROCESS_LOG.names,
            col("end_date").isNotNull().alias("finished"),
            whole_periods_between(col("start_date"), col("end_date"), SECOND).alias(
                "duration_seconds"
            ),
            *(zeroifnull(name).alias(name) for name in count_columns),
        )
    )
