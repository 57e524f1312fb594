"""Stream the workers' scrape attempts into the registry and its archive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators import outcomes
from forecourt.sources.registry import Registry
from forecourt.streaming.runner import Schedule, commit_each_batch


def merge_attempts(
    attempts: DataFrame, registry: Registry, schedule: Schedule
) -> StreamingQuery:
    """Archive every attempt and merge its outcome into `ads`. The result is independent of arrival order.

    Each micro-batch only appends rows for the adverts it contains, and the finder can run concurrently.
    """
    outcomes_df = outcomes.classify_outcomes(attempts).select(
        outcomes.OUTCOME_SCHEMA.names
    )
    return commit_each_batch(
        outcomes_df, "append", registry, schedule, registry.outcome_changes
    )
