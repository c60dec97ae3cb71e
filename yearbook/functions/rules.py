"""Helpers that build status codes and warning lists from named conditions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Condition = Column | str


def first_matching_rule(
    otherwise: Column | str | None = None, **conditions: Condition
) -> Column:
    """Return the name of the first true condition, or ``otherwise``. String conditions are parsed as Spark SQL."""
    (first_name, first_condition), *remaining_rules = conditions.items()
    case_expr = F.when(_to_column(first_condition), first_name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(_to_column(condition), name)
    return case_expr.otherwise(otherwise)


def all_matching_rules(**conditions: Condition) -> Column:
    """Return the names of all true conditions in argument order. String conditions are parsed as Spark SQL."""
    return F.array_compact(
        F.array(
            *[
                F.when(_to_column(condition), name)
                for name, condition in conditions.items()
            ]
        )
    )


def _to_column(condition: Condition) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition
