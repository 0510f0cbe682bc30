"""Named data-quality rules ("expectations") over DataFrames.

A rule is a SQL predicate with an action: ``warn`` keeps failing rows and counts them,
``drop`` removes them. A predicate that evaluates to NULL fails. Every rule is counted
independently over the input, before any row is dropped.

Two ways to get the counts:

* ``report(df, rules)`` - a small DataFrame with one row per rule (one aggregation pass).
* ``enforce(df, rules)`` - the kept rows plus a Spark ``Observation`` that fills in the
  counts as a side effect of whatever action writes the kept rows, so storing a silver
  table and counting its rule failures costs one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str  # SQL boolean expression over the dataset's columns
    action: str = DROP

    def passes(self) -> Column:
        """True when the predicate holds; NULL results count as failures."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def not_null(column: str, action: str = DROP, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_not_null", f"{column} IS NOT NULL", action)


def _keep_condition(rules: list[Rule]) -> Column | None:
    cond = None
    for r in rules:
        if r.action == DROP:
            cond = r.passes() if cond is None else (cond & r.passes())
    return cond


def dropped(rules: list[Rule]) -> Column:
    """Whether a row fails any drop rule."""
    cond = _keep_condition(rules)
    return F.lit(False) if cond is None else ~cond


def enforce(df: DataFrame, rules: list[Rule], label: str = "rules") -> tuple[DataFrame, Observation]:
    """Rows passing every drop rule, and an Observation of per-rule failure counts.

    The observation is filled once an action runs over the returned DataFrame; read it
    with ``observation.get`` (keys ``<rule>_failed`` and ``rows``).
    """
    obs = Observation(label)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~r.passes()).alias(f"{r.name}_failed") for r in rules]
    observed = df.observe(obs, *metrics)
    cond = _keep_condition(rules)
    return (observed if cond is None else observed.filter(cond)), obs


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows passing every drop rule (warn rules keep their rows)."""
    cond = _keep_condition(rules)
    return df if cond is None else df.filter(cond)


def report(df: DataFrame, rules: list[Rule], dataset: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per rule: dataset, rule, action, passed, failed - in a single pass. With ``by``,
    one row per rule and value of these columns, which come first."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~r.passes()).alias(f"f{i}") for i, r in enumerate(rules)]
    totals = df.groupBy(*by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(r.name).alias("rule"),
                F.lit(r.action).alias("action"),
                (F.col("rows") - F.col(f"f{i}")).alias("passed"),
                F.col(f"f{i}").alias("failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return totals.select(*by, F.inline(entries))


def observation_rows(obs: Observation, rules: list[Rule], dataset: str) -> list[tuple]:
    """The filled Observation as (dataset, rule, action, passed, failed) tuples."""
    values = obs.get
    rows = values["rows"]
    return [
        (dataset, r.name, r.action, rows - values[f"{r.name}_failed"], values[f"{r.name}_failed"])
        for r in rules
    ]
