"""Replay insert and update statements, validating each against the state left by all earlier statements."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tamiz.functions.sql import (
    all_not_null,
    case_when,
    ident,
    quote_identifiers,
    column_list_sql,
    literal,
    aliased_columns,
)
from tamiz.operators.changes import (
    apply_updates,
    first_reason_per_statement,
    find_malformed_statements,
    find_key_conflicts,
    with_reason,
    drop_rejected_statements,
)
from tamiz.operators.joins import skew_aware_join
from tamiz.operators.reshape import union_all
from tamiz.operators.selection import select_columns
from tamiz.operators.verdicts import refused_statements
from tamiz.runtime import checkpoint


class ReplayResult(NamedTuple):
    """The final table, the inserted request rows, and the rejected statements with their ``reason``."""

    table: DataFrame
    inserted: DataFrame
    refused_inserts: DataFrame
    refused_updates: DataFrame


def replay_statements(
    target_df: DataFrame,
    inserts_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    state_col: str,
    locked_state: str,
    statement_col: str,
) -> ReplayResult:
    """Return the result of applying each statement atomically in order, with inserts before updates on ties.

    An insert is rejected if a key is null, duplicated or already exists. An update ignores null and unmatched keys,
    and is rejected if it has duplicate keys or changes a row from ``locked_state`` to another non-null state.
    Setting the state to null unlocks the row.

    Updates never add or remove keys, so all inserts are validated before any updates.
    """

    def find_rejections(df: DataFrame, reason: str, **step_exprs: str) -> DataFrame:
        steps_df = df.select(
            *aliased_columns(
                step_exprs,
                statement=ident(statement_col),
                key=f"struct({column_list_sql(keys)})",
            )
        )
        return with_reason(
            refused_statements(steps_df).toDF(statement_col), statement_col, reason
        )

    target_conflicts_df = find_key_conflicts(target_df, inserts_df, keys, statement_col)
    invalid_inserts_df = checkpoint(
        first_reason_per_statement(
            [
                find_malformed_statements(inserts_df, keys, statement_col),
                target_conflicts_df,
            ],
            statement_col,
        )
    )
    candidate_inserts_df = drop_rejected_statements(
        inserts_df, invalid_inserts_df, statement_col
    )
    insert_conflicts_df = find_rejections(
        candidate_inserts_df,
        "existing_key",
        flagged="FALSE",
        checks="TRUE",
        sets="TRUE",
    )
    rejected_inserts_df = checkpoint(
        invalid_inserts_df.unionByName(insert_conflicts_df)
    )
    inserted_df = checkpoint(
        drop_rejected_statements(inserts_df, rejected_inserts_df, statement_col)
    )

    is_locked = f"{ident(state_col)} <=> {literal(locked_state)}"
    initial_states_df = union_all(
        [
            target_df.select(
                *quote_identifiers(keys), *aliased_columns(_locked=is_locked)
            ),
            inserted_df.select(
                *quote_identifiers(keys),
                *aliased_columns(_locked=is_locked, _inserted_by=ident(statement_col)),
            ),
        ]
    )
    keyed_updates_df = updates_df.filter(all_not_null(keys))
    malformed_updates_df = checkpoint(
        find_malformed_statements(keyed_updates_df, keys, statement_col).distinct()
    )
    matched_df = skew_aware_join(
        drop_rejected_statements(keyed_updates_df, malformed_updates_df, statement_col),
        initial_states_df,
        keys,
        "inner",
    )
    matched_df = checkpoint(
        matched_df.filter(
            f"_inserted_by IS NULL OR _inserted_by <= {ident(statement_col)}"
        )
    )
    lock_violations_df = find_rejections(
        matched_df,
        "locked_state",
        flagged="_locked",
        checks=f"{ident(state_col)} IS NOT NULL AND NOT ({is_locked})",
        sets=case_when([(is_locked, "TRUE"), (f"{ident(state_col)} IS NULL", "FALSE")]),
    )
    rejected_updates_df = checkpoint(
        malformed_updates_df.unionByName(lock_violations_df)
    )

    post_insert_df = target_df.unionByName(
        select_columns(inserted_df, target_df.columns)
    )
    result_df = apply_updates(
        post_insert_df,
        drop_rejected_statements(matched_df, rejected_updates_df, statement_col),
        keys,
        statement_col,
    )
    return ReplayResult(
        result_df, inserted_df, rejected_inserts_df, rejected_updates_df
    )
