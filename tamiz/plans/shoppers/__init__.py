"""Jobs that prepare a shop's purchase export for reporting."""

from tamiz.plans.shoppers.preparation import (
    shopper_describe,
    shopper_export_run,
    shopper_fill_approx,
    shopper_prepare,
    shopper_redundant_columns,
)

__all__ = [
    "shopper_describe",
    "shopper_export_run",
    "shopper_fill_approx",
    "shopper_prepare",
    "shopper_redundant_columns",
]
