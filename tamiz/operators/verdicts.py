"""Conflict resolution for atomic statements whose preconditions depend on which earlier statements were applied.

Every key has one boolean flag, such as "exists" or "locked". A statement has one step per key that it references:

* ``checks``: the statement is rejected if the key's flag is true when it runs;
* ``sets``: the flag's value after the statement is applied, or null to leave it unchanged;
* ``flagged``: the flag's initial value, before the first statement.

The semantics are sequential, but most outcomes don't depend on unresolved statements. A pruning pass resolves all of
those at once using running aggregates per key, which handles hot keys well, and keeps only steps with unresolved
dependencies. Pruning repeats while each pass at least halves the step count. The remaining statements are grouped
into connected components by shared keys. Large groups are pruned and regrouped while they keep shrinking, and then
all groups are replayed in parallel, each in statement order.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.functions.sql import with_columns, aliased_columns
from tamiz.operators.components import connected_components
from tamiz.operators.joins import skew_aware_join
from tamiz.operators.ordering import with_running_totals
from tamiz.operators.reshape import union_all
from tamiz.runtime import (
    Materializer,
    checkpoint,
    scratch_tables,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

# A group with more steps than this is replayed in a single task only after pruning and regrouping have stalled.
MAX_STEPS_PER_GROUP = 100_000

# Pruning has stalled if a pass leaves more than this fraction of the steps in large groups. A dependency chain shrinks
# by only one or two statements per pass, so iterating until convergence would take time quadratic in its length.
_STALL_RATIO = 0.95


def refused_statements(steps: DataFrame) -> DataFrame:
    """Return exactly the statements that fail when all are run in order of the integer column ``statement``.

    ``steps`` has one row per statement and key: ``statement``, ``key``, ``flagged``, ``checks`` and ``sets``.
    """
    steps = steps.selectExpr(
        "bigint(statement)",
        "key",
        "flagged",
        "checks",
        "sets",
        "bigint(NULL) AS flagged_at",
    )
    failed_dfs, step_counts = [], []
    with scratch_tables(steps.sparkSession) as materialize:
        while len(step_counts) < 2 or 2 * step_counts[-1] <= step_counts[-2]:
            failed, steps = _prune_steps(materialize(steps) if step_counts else steps)
            failed_dfs.append(failed)
            step_counts.append(steps.count())
            if not step_counts[-1]:
                return union_all(failed_dfs)
        grouped = _assign_connected_groups(materialize(steps))
        if step_counts[-1] > MAX_STEPS_PER_GROUP:
            large_group_failures, grouped = _shrink_large_groups(grouped, materialize)
            failed_dfs += large_group_failures
        return union_all([*failed_dfs, checkpoint(_replay_by_group(grouped))])


def _prune_steps(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the statements that fail regardless of any unresolved ones, and the steps that are still needed.

    A statement with no remaining checks is guaranteed to be applied. Its writes are propagated to ``flagged`` and
    ``flagged_at`` of the later steps on its keys, and it is dropped from the table.
    """
    unresolved = (
        steps.filter("checks").selectExpr("statement", "TRUE AS undecided").distinct()
    )
    event_conditions = {
        "raised": "undecided IS NULL AND sets",
        "lowered": "undecided IS NULL AND NOT sets",
        "maybe_raised": "undecided AND sets",
        "maybe_lowered": "undecided AND NOT sets",
        "checked": "checks",
    }
    event_exprs = {
        name: f"if({condition}, statement, NULL)"
        for name, condition in event_conditions.items()
    }
    events = with_columns(
        skew_aware_join(steps, unresolved, ["statement"]), event_exprs
    )
    history = with_running_totals(
        events,
        list(event_conditions),
        ["statement"],
        ["key"],
        aggregate="max",
        many_groups=True,
    )
    last_write = "CASE flagged_at WHEN raised_before THEN TRUE WHEN lowered_before THEN FALSE ELSE flagged END"
    known_state = with_columns(
        history, flagged_at="greatest(flagged_at, raised_before, lowered_before)"
    )
    known_state = with_columns(known_state, flagged=last_write)
    # A check stays pending only if an unresolved statement since the last known write could have flipped the flag.
    conflicting_write = "if(flagged, maybe_lowered_before, maybe_raised_before)"
    is_pending = (
        f"coalesce({conflicting_write} > flagged_at, {conflicting_write} IS NOT NULL)"
    )
    evaluated = known_state.select(
        "statement",
        "key",
        "flagged",
        "flagged_at",
        *aliased_columns(
            fails=f"checks AND flagged AND NOT {is_pending}",
            checks=f"checks AND {is_pending}",
            sets="if(statement < checked_total, sets, NULL)",
        ),
    )
    evaluated = checkpoint(evaluated.filter("fails OR checks OR sets IS NOT NULL"))
    failed = evaluated.filter("fails").select("statement").distinct()
    return failed, skew_aware_join(
        evaluated.drop("fails"), failed, ["statement"], "left_anti"
    )


def _assign_connected_groups(steps: DataFrame) -> DataFrame:
    """Add ``group``, the lowest statement ID in each connected component of statements linked by shared keys."""
    first_statements = steps.groupBy("key").agg(
        *aliased_columns(opener="min(statement)")
    )
    components = connected_components(
        skew_aware_join(steps, first_statements, ["key"]).select("statement", "opener")
    )
    labelled = skew_aware_join(
        steps, components.toDF("statement", "group"), ["statement"]
    )
    return with_columns(labelled, group="coalesce(`group`, statement)")


def _shrink_large_groups(
    grouped: DataFrame, materialize: Materializer
) -> tuple[list[DataFrame], DataFrame]:
    """Prune and regroup large groups until progress stalls. Return the failed statements and all remaining steps."""
    failed_dfs = []
    small_group_dfs = []
    step_counts = []
    while True:
        grouped = materialize(grouped)
        large_groups = materialize(
            grouped.groupBy("group")
            .agg(*aliased_columns(n_steps="count(*)"))
            .filter(f"n_steps > {MAX_STEPS_PER_GROUP}")
        )
        step_counts.append(large_groups.selectExpr("sum(n_steps)").first()[0])
        if not step_counts[-1] or (
            len(step_counts) > 1 and step_counts[-1] > _STALL_RATIO * step_counts[-2]
        ):
            return failed_dfs, union_all([*small_group_dfs, grouped])
        small_group_dfs.append(
            skew_aware_join(grouped, large_groups, ["group"], "left_anti")
        )
        steps = skew_aware_join(grouped, large_groups, ["group"], "left_semi").drop(
            "group"
        )
        # Prune twice: one pass determines that a statement will be applied, and only the next propagates its writes.
        for _ in range(2):
            failed, steps = _prune_steps(materialize(steps))
            failed_dfs.append(failed)
        grouped = _assign_connected_groups(materialize(steps))


def _replay_by_group(grouped: DataFrame) -> DataFrame:
    """Replay each group's statements in order and return those that fail."""
    serialized = with_columns(grouped, key="to_json(struct(key))")
    ordered = serialized.repartition("group").sortWithinPartitions("group", "statement")
    return ordered.mapInArrow(_replay_batches, "statement bigint")


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = (step for batch in batches for step in batch.to_pylist())
    failed = [
        statement
        for _, group in groupby(steps, itemgetter("group"))
        for statement in _find_failed_statements(group)
    ]
    yield pa.record_batch({"statement": pa.array(failed, pa.int64())})


def _find_failed_statements(ordered_steps: Iterator[dict]) -> Iterator[int]:
    last_writes: dict[str, tuple[int, bool]] = {}

    def is_flagged(step: dict) -> bool:
        written_at, value = last_writes.get(step["key"], (None, None))
        is_newer = written_at is not None and (
            step["flagged_at"] is None or written_at > step["flagged_at"]
        )
        return value if is_newer else step["flagged"]

    for statement, group in groupby(ordered_steps, itemgetter("statement")):
        steps = list(group)
        if any(step["checks"] and is_flagged(step) for step in steps):
            yield statement
        else:
            last_writes.update(
                (step["key"], (statement, step["sets"]))
                for step in steps
                if step["sets"] is not None
            )
