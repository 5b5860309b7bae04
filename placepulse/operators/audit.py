"""Checks of real service data: which rows break the schema's rules or point to missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What breaks each rule.  A condition that is null doesn't.
RULES = {
    "users": {"score_range": "trust_score < 0 or trust_score > 100"},
    "locations": {
        "unknown_category": "category is null or category not in ('SCHOOL', 'CAFE')",
        "no_fence": "geom is null or geofence_radius_m is null",
    },
    "reports": {
        "unknown_level": "reported_congestion is null or reported_congestion not in ('LOW', 'MEDIUM', 'HIGH')",
        "no_position": "report_geom is null",
        "wrong_hour": "not hour <=> hour(reported_at)",
        "wrong_weekday": "day_of_week != weekday(reported_at)",
    },
    "votes": {"unknown_type": "vote_type is null or vote_type not in ('agree', 'disagree')"},
}
# Rule, column, and the table whose first column must have its value.
REFERENCES = {
    "reports": [("unknown_reporter", "reporter_id", "users"), ("unknown_place", "location_id", "locations")],
    "votes": [("unknown_report", "report_id", "reports"), ("unknown_voter", "voter_id", "users")],
}


def rule_names() -> list[tuple[str, str]]:
    """Every (table, rule)."""
    return [(t, r) for t in RULES for r in [*RULES[t], *(name for name, _, _ in REFERENCES.get(t, []))]]


def offences(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """(table_name, row_id, rule) for each id of table ``name`` with a row that breaks the rule."""
    table = tables[name]
    key = table.columns[0]
    broken = F.array_compact(F.array(*[F.when(F.expr(test), rule) for rule, test in RULES[name].items()]))
    found = table.select(F.col(key).alias("row_id"), F.explode(broken).alias("rule"))
    for rule, column, other in REFERENCES.get(name, []):
        known = tables[other].select(F.col(tables[other].columns[0]).alias(column))
        found = found.unionByName(table.select(F.col(key).alias("row_id"), F.col(column).alias("_named")).join(
            known, F.col("_named") == known[column], "left_anti").select("row_id", F.lit(rule).alias("rule")))
    return found.distinct().select(F.lit(name).alias("table_name"), "row_id", "rule")
