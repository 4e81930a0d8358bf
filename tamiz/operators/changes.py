"""Batch insert, update and delete operations with constraint checks on keyed tables.

Nothing is modified in place: an operator takes the current table and the requests, and returns the updated table. A
statement is a group of request rows that succeeds or fails atomically.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tamiz.functions.sql import (
    all_not_null,
    with_columns,
    case_when,
    ident,
    quote_identifiers,
    column_list_sql,
    literal,
    aliased_columns,
)
from tamiz.operators.joins import skew_aware_join, lookup
from tamiz.operators.ordering import with_row_numbers
from tamiz.operators.reshape import union_all
from tamiz.operators.rules import classify_by_rules
from tamiz.operators.selection import dedupe_by_key, select_columns
from tamiz.runtime import checkpoint


class ChangeResult(NamedTuple):
    """The updated table and the outcomes of the change requests."""

    table: DataFrame
    outcomes: DataFrame


def insert_validated(
    target: DataFrame,
    source: DataFrame,
    key: str,
    required_cols: Sequence[str],
    order_by: str,
) -> ChangeResult:
    """Validate and insert rows as if processed sequentially, ordered by the unique column ``order_by``.

    Each row's ``outcome`` is ``missing_field``, ``duplicate`` or ``inserted``. A rejected row doesn't reserve its key.
    """
    is_complete = all_not_null([key, *required_cols])
    first_per_key = (
        source.filter(is_complete)
        .groupBy(ident(key))
        .agg(*aliased_columns({order_by: f"min({ident(order_by)})"}))
    )
    accepted = first_per_key.join(
        select_columns(target, [key]), key, "left_anti"
    ).selectExpr(ident(order_by), "TRUE AS _wins")
    rules = [(f"NOT {is_complete}", "missing_field"), ("_wins", "inserted")]
    outcomes = classify_by_rules(
        source.join(accepted, order_by, "left"), rules, "duplicate", "outcome"
    ).drop("_wins")
    outcomes = checkpoint(outcomes)
    return ChangeResult(
        target.unionByName(
            select_columns(outcomes.filter("outcome = 'inserted'"), target.columns)
        ),
        outcomes,
    )


def delete_restricted(
    parent: DataFrame, child: DataFrame, requests: DataFrame, key: str, order_by: str
) -> ChangeResult:
    """Delete parent rows as if processed sequentially, unless a child row references them (ON DELETE RESTRICT).

    Each request's ``outcome`` is ``blocked``, ``deleted`` or ``not_found``.
    """
    key_occurrences = union_all(
        [
            requests.selectExpr(ident(key), f"{ident(order_by)} AS _first"),
            parent.selectExpr(ident(key), "TRUE AS _stored"),
            child.selectExpr(ident(key), "TRUE AS _in_use"),
        ]
    )
    key_states = key_occurrences.groupBy(ident(key)).agg(
        *aliased_columns(
            _first="min(_first)", _stored="max(_stored)", _in_use="max(_in_use)"
        )
    )
    rules = [
        ("_in_use", "blocked"),
        (f"_stored AND {ident(order_by)} = _first", "deleted"),
    ]
    requests_with_state = skew_aware_join(
        requests, key_states.filter("_first IS NOT NULL"), [key]
    )
    outcomes = classify_by_rules(
        requests_with_state, rules, "not_found", "outcome"
    ).drop("_first", "_stored", "_in_use")
    outcomes = checkpoint(outcomes)
    deleted_keys = select_columns(outcomes.filter("outcome = 'deleted'"), [key])
    return ChangeResult(
        skew_aware_join(parent, deleted_keys, [key], "left_anti"), outcomes
    )


def refused_inserts(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    statement_col: str,
    violations: Iterable[DataFrame] = (),
) -> DataFrame:
    """Return the rejected insert statements, each with a ``reason``.

    A statement is invalid if it appears in ``violations``, or has a key that is null, duplicated or in ``target``.
    A valid statement is still rejected if an earlier valid statement, applied or not, contains one of its keys.
    """
    violations = [*violations, find_malformed_statements(source, keys, statement_col)]
    if target is not None:
        violations.append(find_key_conflicts(target, source, keys, statement_col))
    invalid_statements = checkpoint(
        first_reason_per_statement(violations, statement_col)
    )
    valid_rows = drop_rejected_statements(
        select_columns(source, [statement_col, *keys]),
        invalid_statements,
        statement_col,
    )
    key_stats = valid_rows.groupBy(*quote_identifiers(keys)).agg(
        *aliased_columns(_first=f"min({ident(statement_col)})", _claims="count(*)")
    )
    conflicts = skew_aware_join(
        valid_rows, key_stats.filter("_claims > 1"), keys, "inner"
    )
    later_statements = with_reason(
        conflicts.filter(f"{ident(statement_col)} > _first"),
        statement_col,
        "key_claimed_earlier",
    )
    return checkpoint(invalid_statements.unionByName(later_statements.distinct()))


def find_transition_violations(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    state_col: str,
    locked_state: str,
) -> DataFrame:
    """Return the ``new`` rows that would move an ``old`` row out of ``locked_state``. Null states are not violations.

    The state column is replaced by ``old_<state_col>`` and ``new_<state_col>``.
    """
    before = select_columns(
        old.filter(f"{ident(state_col)} = {literal(locked_state)}"), [*keys, state_col]
    )
    after = new.filter(
        f"{ident(state_col)} != {literal(locked_state)}"
    ).withColumnRenamed(state_col, f"new_{state_col}")
    return skew_aware_join(
        after, before.withColumnRenamed(state_col, f"old_{state_col}"), keys, "inner"
    )


def update_guarded(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    state_col: str,
    locked_state: str,
    statement_col: str,
    order_by: str,
) -> ChangeResult:
    """Apply update statements, validating each against the original table only; the latest change per key wins.

    ``changes`` supplies new values for all of the target's non-key columns. ``outcomes`` lists the statements rejected
    for a duplicate key or a transition out of ``locked_state``. Changes with a null or unmatched key are ignored.
    """
    keyed_changes = changes.filter(all_not_null(keys))
    violations = with_reason(
        find_transition_violations(
            target, keyed_changes, keys, state_col, locked_state
        ),
        statement_col,
        "locked_state",
    )
    rejected = checkpoint(
        first_reason_per_statement(
            [find_malformed_statements(keyed_changes, keys, statement_col), violations],
            statement_col,
        )
    )
    return ChangeResult(
        apply_updates(
            target,
            drop_rejected_statements(keyed_changes, rejected, statement_col),
            keys,
            order_by,
        ),
        rejected,
    )


def apply_updates(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Overwrite each matched row with its latest change, including null values."""
    value_cols = [name for name in target.columns if name not in keys]
    packed = changes.selectExpr(
        *quote_identifiers(keys),
        f"{ident(order_by)} AS _order",
        f"struct({column_list_sql(value_cols)}) AS _new",
    )
    latest = dedupe_by_key(packed, keys, ["_order"], last=True).drop("_order")
    update_exprs = {
        name: f"if(_new IS NULL, {ident(name)}, _new.{ident(name)})"
        for name in value_cols
    }
    return with_columns(lookup(target, latest, keys), update_exprs).drop("_new")


def audit_inserts(
    inserted: DataFrame,
    keys: Sequence[str],
    detail_exprs: Mapping[str, str],
    last_id: int = 0,
    order_by: str | None = None,
) -> DataFrame:
    """Return one audit row per inserted row: a ``log_id`` starting at ``last_id + 1``, its keys and ``detail_exprs``.

    With ``order_by``, ids are consecutive in that column's order. Without it, each task numbers its own rows, which
    leaves gaps but avoids a shuffle; ``inserted`` must then be a file scan or checkpoint so retries are deterministic.
    """
    if order_by:
        numbered = with_row_numbers(inserted, [order_by], "_serial")
        min_serial = 1
    else:
        numbered = with_columns(inserted, _serial="monotonically_increasing_id()")
        # Generated ids increase with the partition index, so the first row has the minimum.
        (min_serial,) = numbered.select("_serial").first() or (0,)
    return numbered.select(
        *aliased_columns(log_id=f"_serial + {last_id + 1 - min_serial}"),
        *quote_identifiers(keys),
        *aliased_columns(detail_exprs),
    )


def find_malformed_statements(
    df: DataFrame, keys: Sequence[str], statement_col: str
) -> DataFrame:
    """Find statements that contain a null or duplicate key."""
    key_counts = df.groupBy(*quote_identifiers([statement_col, *keys])).agg(
        *aliased_columns(_copies="count(*)")
    )
    reason = case_when(
        [(f"NOT {all_not_null(keys)}", "'null_key'"), ("_copies > 1", "'repeated_key'")]
    )
    return key_counts.selectExpr(ident(statement_col), f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )


def find_key_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str], statement_col: str
) -> DataFrame:
    """Find statements with a key that already exists in ``target``."""
    return with_reason(
        skew_aware_join(source, select_columns(target, keys), keys, "inner"),
        statement_col,
        "existing_key",
    )


def with_reason(df: DataFrame, statement_col: str, reason: str) -> DataFrame:
    """Project invalid rows to their statement id and a constant ``reason``."""
    return df.selectExpr(ident(statement_col), f"{literal(reason)} AS reason")


def first_reason_per_statement(
    violations: Sequence[DataFrame], statement_col: str
) -> DataFrame:
    """Keep one reason per statement, from the first DataFrame in ``violations`` that contains the statement."""
    ranked = union_all(
        df.selectExpr("*", f"{rank} AS _rank") for rank, df in enumerate(violations)
    )
    return ranked.groupBy(ident(statement_col)).agg(
        *aliased_columns(reason="min(struct(_rank, reason)).reason")
    )


def drop_rejected_statements(
    df: DataFrame, rejected: DataFrame, statement_col: str
) -> DataFrame:
    """Drop all rows that belong to the ``rejected`` statements."""
    return skew_aware_join(
        df, select_columns(rejected, [statement_col]), [statement_col], "left_anti"
    )
