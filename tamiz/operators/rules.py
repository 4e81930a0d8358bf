"""Classify text using an ordered list of rules compiled to a plain projection."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tamiz.functions.sql import with_columns, case_when, ident, literal, map_lookup

_CATCH_ALL_TESTS = ("any", "keep")


class Rule(NamedTuple):
    """A rule that assigns ``outcome`` to values matching ``test``. The lowest matching id takes precedence.

    ``equals`` and ``contains`` compare against ``match_text``. ``any`` always matches. ``keep`` always matches and
    appends the value to the outcome. Unrecognised tests never match.
    """

    rule_id: int
    test: str
    match_text: str
    outcome: str

    def fits(self, value: str) -> bool:
        """Return whether this rule matches ``value``."""
        if self.test == "equals":
            return value == self.match_text
        return (
            self.match_text in value
            if self.test == "contains"
            else self.test in _CATCH_ALL_TESTS
        )

    def can_give(self, result: str) -> bool:
        """Return whether this rule can produce ``result`` for some input."""
        return (
            result.startswith(self.outcome)
            if self.test == "keep"
            else result == self.outcome
        )


def classify_by_rules(
    df: DataFrame, rules: Iterable[tuple[str, Any]], default: Any, out: str
) -> DataFrame:
    """Label each row using the first matching ``(SQL condition, label)`` pair."""
    return with_columns(
        df,
        {
            out: case_when(
                ((condition, literal(label)) for condition, label in rules),
                literal(default),
            )
        },
    )


def classify_by_lookup(
    df: DataFrame,
    col: str,
    rules: Sequence[Rule],
    out: str,
    rule_id_col: str | None = None,
) -> DataFrame:
    """Label a string column by exact, substring and catch-all rules; ``rule_id_col`` stores the matched rule's id."""
    output_exprs = {out: rule_outcome_expr(ident(col), rules)}
    if rule_id_col:
        rule_id_expr = _build_rule_expr(
            ident(col),
            rules,
            lambda rule: rule.rule_id,
            lambda rule: literal(rule.rule_id),
        )
        output_exprs[rule_id_col] = f"bigint({rule_id_expr})"
    return with_columns(df, output_exprs)


def rule_outcome_expr(text_expr: str, rules: Sequence[Rule]) -> str:
    """Build a SQL expression for the outcome of the first rule matching ``text_expr``, or null if none match."""

    def build_outcome_expr(rule: Rule) -> str:
        return (
            f"concat({literal(rule.outcome)}, {text_expr})"
            if rule.test == "keep"
            else literal(rule.outcome)
        )

    return f"string({_build_rule_expr(text_expr, rules, lambda rule: rule.outcome, build_outcome_expr)})"


def rules_to_replacements(rules: Iterable[Rule]) -> Mapping[str, str]:
    """Convert rules to a mapping of exact-match replacements."""
    return {rule.match_text: rule.outcome for rule in sorted(rules, reverse=True)}


def _build_rule_expr(
    text_expr: str,
    rules: Sequence[Rule],
    get_lookup_value: Callable[[Rule], Any],
    build_fallback_expr: Callable[[Rule], str],
) -> str:
    """Build one map lookup for unshadowed exact matches, falling back to substring and catch-all rules in order."""
    exact_matches: dict[str, Any] = {}
    fallback_rules: list[Rule] = []
    for rule in sorted(rules):
        if rule.test == "contains" or rule.test in _CATCH_ALL_TESTS:
            fallback_rules.append(rule)
        elif rule.test == "equals" and not any(
            prior_rule.fits(rule.match_text) for prior_rule in fallback_rules
        ):
            exact_matches.setdefault(rule.match_text, get_lookup_value(rule))
    branches = (
        (
            (
                f"contains({text_expr}, {literal(rule.match_text)})"
                if rule.test == "contains"
                else "TRUE"
            ),
            build_fallback_expr(rule),
        )
        for rule in fallback_rules
    )
    return map_lookup(text_expr, exact_matches, case_when(branches))
