"""SQL expressions that assign numeric values to labelled bins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tamiz.functions.sql import case_when, literal


@dataclass(frozen=True)
class Bands:
    """Ordered bins with inclusive upper bounds; the last bin is unbounded.

    ``exact`` maps individual values, such as a delay of zero, to labels that take precedence over the bins.
    """

    uppers: Sequence[float]
    labels: Sequence[str]
    exact: Mapping[float, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.uppers) + 1:
            raise ValueError("Bands need one more label than upper limits")
        if list(self.uppers) != sorted(self.uppers):
            raise ValueError("Upper limits must not fall")

    @property
    def levels(self) -> list[str]:
        """All labels in display order."""
        return [*self.exact.values(), *self.labels]

    def label(self, expr: str) -> str:
        """Return an expression for the bin label of ``expr``; null and NaN map to null."""
        branches = [(f"{expr} IS NULL OR isnan({expr})", "NULL")]
        branches += [
            (f"{expr} = {literal(value)}", literal(label))
            for value, label in self.exact.items()
        ]
        branches += [
            (f"{expr} <= {literal(upper)}", literal(label))
            for upper, label in zip(self.uppers, self.labels)
        ]
        return case_when(branches, literal(self.labels[-1]))
