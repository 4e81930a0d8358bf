"""Audit logging for streaming inserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tamiz.operators.changes import audit_inserts
from tamiz.operators.selection import select_columns
from tamiz.sources.outputs import JobOutput
from tamiz.streaming.feeds import process_available_batches
from tamiz.streaming.sinks import AppendTable


def audit_stream(
    inserts_df: DataFrame,
    audit_log: AppendTable,
    keys: Sequence[str],
    details: Mapping[str, str],
    output: JobOutput,
) -> None:
    """Log each row of a file stream exactly once, with its keys and SQL ``details``. IDs increase across batches."""

    def log_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_log.append(
            audit_inserts(
                batch_df, keys, details, _get_max_id_before_batch(audit_log, batch_id)
            ),
            batch_id,
        )

    process_available_batches(select_columns(inserts_df, keys), log_batch, output)


def _get_max_id_before_batch(audit_log: AppendTable, batch_id: int) -> int:
    """Return the maximum ``log_id`` written before ``batch_id``, or 0 if there is none.

    The maximum is always in the latest non-empty batch, so older batches are not read.
    """
    for previous_batch_id in reversed(audit_log.batches(before=batch_id)):
        if (
            max_id := audit_log.read([previous_batch_id])
            .selectExpr("max(log_id)")
            .first()[0]
        ):
            return max_id
    return 0
