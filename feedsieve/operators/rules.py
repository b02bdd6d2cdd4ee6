"""Declarative validation rules, each with a name, a severity and a row-level condition."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.logic import any_of
from feedsieve.functions.text import is_blank
from feedsieve.schema import TYPED_FIELDS

ERROR, WARNING = "error", "warning"
FINDING_SEPARATOR = " | "

# Field labels used in messages, in the order in which a row's findings are listed.
FIELD_LABELS = {
    "invoice_no": "invoice number",
    "invoice_dt": "invoice date",
    "cust_name": "customer name",
    "warehouse_loc": "warehouse location",
    "partner_code": "partner code",
    "price_amt": "price",
    "qty": "quantity",
}


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule, violated when `condition` is true. Errors reject a row; warnings do not.

    Conditions can reference the staged string as `<field>` and its typed value as `<field>_c`.
    """

    name: str
    severity: str
    condition: Column

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARNING):
            raise ValueError(
                f"severity must be {ERROR!r} or {WARNING!r}, not {self.severity!r}"
            )

    @property
    def finding(self) -> str:
        return f"{self.severity}: {self.name}"


def range_warnings(run_time: Column, means: Column) -> dict[str, Rule]:
    """Return range warning rules keyed by field. `means` is a struct of avg_qty and avg_price."""
    limits = {
        "invoice_dt": ("future invoice date", run_time),
        "price_amt": ("price out of range", means["avg_price"]),
        "qty": ("quantity out of range", means["avg_qty"]),
    }
    return {
        field: Rule(name, WARNING, (F.col(field) != "") & (F.col(f"{field}_c") > limit))
        for field, (name, limit) in limits.items()
    }


def standard_rules(warnings: Mapping[str, Rule] | None = None) -> list[Rule]:
    """Return the null, type and master data rules, plus any given warnings, in message order.

    A field's rules are mutually exclusive, so each field produces at most one finding.
    """
    rules = []
    for field in FIELD_LABELS:
        rules += _field_rules(field)
        if warnings and field in warnings:
            rules.append(warnings[field])
    return [*rules, *_master_rules()]


@functools.cache
def _field_rules(field: str) -> tuple[Rule, ...]:
    blank = is_blank(field)
    label = FIELD_LABELS[field]
    null_rule = Rule(f"null {label}", ERROR, blank)
    if field not in TYPED_FIELDS:
        return (null_rule,)
    return null_rule, Rule(
        f"datatype mismatch - {label}", ERROR, ~blank & F.isnull(f"{field}_c")
    )


@functools.cache
def _master_rules() -> tuple[Rule, ...]:
    has_lookup_keys = F.isnotnull("partner_code_c") & F.isnotnull("warehouse_loc")
    return (
        Rule(
            "distributor not in master",
            ERROR,
            F.isnotnull("cust_name") & ~F.col("name_listed"),
        ),
        Rule(
            "partner-location mismatch", ERROR, has_lookup_keys & ~F.col("place_listed")
        ),
    )


def build_error_message(rules: Iterable[Rule]) -> Column:
    """Concatenate the findings of all violated rules; return '' if there are none."""
    return F.concat_ws(
        FINDING_SEPARATOR, *[F.when(r.condition, r.finding) for r in rules]
    )


def passes(rules: Iterable[Rule]) -> Column:
    """Return true if no error-severity rule is violated. The result is never null."""
    return ~any_of(r.condition for r in rules if r.severity == ERROR).eqNullSafe(True)


def find_rule_violations(
    df: DataFrame, rules: Iterable[Rule], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and violated rule, with `keep_cols`, rule_name and severity."""
    findings = [
        F.when(
            rule.condition,
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.lit(rule.severity).alias("severity"),
            ),
        )
        for rule in rules
    ]
    candidates = F.array(*findings).cast(
        "array<struct<rule_name string, severity string>>"
    )
    return df.select(*keep_cols, F.inline(candidates)).filter(F.isnotnull("rule_name"))
