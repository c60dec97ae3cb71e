"""Derived metrics: configurable arithmetic formulas over the wide mart's columns.

Formulas are never executed as Python or SQL. Python's parser handles operator precedence,
and only numbers, known columns and the operators below are compiled to column expressions.
"""

import ast
import operator
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.errors import FormulaError
from yearbook.functions.numbers import finite_or_null
from yearbook.operators.marts.catalog import COLUMN_NAME_PATTERN
from yearbook.plans.bounds import collect_bounded

_OPERAND_PATTERN = re.compile(
    r"[A-Za-z_][A-Za-z0-9_]*|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
)
_OPERAND_SEPARATOR_PATTERN = re.compile(r"[-+*/%()\s]*")


def _floor_mod(dividend: Column, divisor: Column) -> Column:
    """Return the remainder with the sign of the divisor. Spark's modulo uses the sign of the dividend."""
    remainder = F.try_mod(dividend, divisor)
    return F.when(
        F.signum(remainder) == -F.signum(divisor), remainder + divisor
    ).otherwise(remainder)


_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: F.try_divide,
    ast.Mod: _floor_mod,
    ast.Pow: F.pow,
}


@dataclass(frozen=True)
class DerivedMetric:
    """A derived column's name, formula and optional rounding precision (round half to even)."""

    name: str
    formula: str
    round_digits: int | None = None

    def inputs(self) -> set[str]:
        """Return the column names referenced by the formula."""
        return {
            operand
            for operand in _OPERAND_PATTERN.findall(self.formula)
            if operand.isidentifier()
        }

    def syntax(self) -> ast.expr:
        """Parse the formula into an AST, quoting each operand so that Python keywords work as column names."""
        quoted = " ".join(_OPERAND_PATTERN.sub(r" ('\g<0>') ", self.formula).split())
        try:
            tree = ast.parse(quoted, mode="eval").body
        except (SyntaxError, RecursionError, MemoryError):
            tree = None
        allowed_nodes = (
            ast.BinOp,
            ast.UnaryOp,
            ast.Constant,
            ast.UAdd,
            ast.USub,
            *_OPERATORS,
        )
        has_valid_tokens = _OPERAND_SEPARATOR_PATTERN.fullmatch(
            _OPERAND_PATTERN.sub("", self.formula)
        )
        if not (
            has_valid_tokens
            and tree
            and all(isinstance(node, allowed_nodes) for node in ast.walk(tree))
        ):
            raise FormulaError(f"{self.name} is not plain arithmetic: {self.formula!r}")
        return tree


def parse_derived_metrics(settings: DataFrame) -> list[DerivedMetric]:
    """Parse the derived metrics from the mart settings, in evaluation order. Raises on invalid syntax."""
    definitions = (
        settings.filter("kind = 'derived_metric'")
        .select("line_no", "name", "content", "round_digits")
        .fillna("")
    )
    metrics = [
        DerivedMetric(*row[1:])
        for row in sorted(collect_bounded(definitions, "derived metrics"))
    ]
    for metric in metrics:
        metric.syntax()
    return metrics


def get_required_columns(metrics: Sequence[DerivedMetric]) -> set[str]:
    """Return the columns a mart must provide: formula inputs not defined by an earlier derived metric."""
    names = [metric.name for metric in metrics]
    return {
        name
        for index, metric in enumerate(metrics)
        for name in metric.inputs()
        if name not in names[:index]
    }


def find_validation_errors(
    metrics: Sequence[DerivedMetric],
    numeric_cols: Collection[str],
    reserved_cols: Collection[str] = (),
) -> Iterator[tuple[DerivedMetric, str, str]]:
    """Yield (metric, error code, message) for invalid syntax, unknown inputs, and malformed or conflicting names.

    Formulas may only reference ``numeric_cols`` and earlier metrics. Names must not collide with those or ``reserved_cols``.
    """
    available_cols = set(numeric_cols)
    for metric in metrics:
        try:
            metric.syntax()
            if unknown_cols := metric.inputs() - available_cols:
                yield metric, "unknown_name", f"{metric.name} names unknown columns: {', '.join(sorted(unknown_cols))}"
        except FormulaError as error:
            yield metric, "bad_formula", str(error)
        if not re.fullmatch(COLUMN_NAME_PATTERN, metric.name):
            yield metric, "bad_column_name", f"{metric.name!r} is not a valid column name"
        if metric.name in available_cols or metric.name in reserved_cols:
            yield metric, "taken_name", f"{metric.name} would overwrite a column"
        available_cols.add(metric.name)


def validate_metrics(
    metrics: Sequence[DerivedMetric],
    numeric_cols: Collection[str],
    reserved_cols: Collection[str] = (),
) -> None:
    """Raise ``FormulaError`` for the first error reported by `find_validation_errors`."""
    for _, _, message in find_validation_errors(metrics, numeric_cols, reserved_cols):
        raise FormulaError(message)


def add_derived_metrics(wide: DataFrame, metrics: Sequence[DerivedMetric]) -> DataFrame:
    """Append a column for each already validated metric. Null operands and non-finite results produce null."""
    # Store each operation in an intermediate column, because the finiteness check references its result twice.
    # Operations at the same depth share one projection.
    projections: list[dict[str, Column]] = []
    results: dict[str, tuple[Column, int]] = {}
    step_counter = count()

    def add_step(expr: Column, depth: int) -> tuple[Column, int]:
        if depth == len(projections):
            projections.append({})
        name = f"_step_{next(step_counter)}"
        projections[depth][name] = finite_or_null(expr)
        return F.col(name), depth + 1

    def compile_node(node: ast.expr) -> tuple[Column, int]:
        if isinstance(node, ast.BinOp):
            (left, left_depth), (right, right_depth) = compile_node(
                node.left
            ), compile_node(node.right)
            return add_step(
                _OPERATORS[type(node.op)](left, right), max(left_depth, right_depth)
            )
        if isinstance(node, ast.UnaryOp):
            operand, depth = compile_node(node.operand)
            return (-operand if isinstance(node.op, ast.USub) else operand), depth
        if node.value in results:
            return results[node.value]
        return (
            F.col(node.value).cast("double")
            if node.value.isidentifier()
            else finite_or_null(F.lit(float(node.value)))
        ), 0

    for metric in metrics:
        value, depth = compile_node(metric.syntax())
        if metric.round_digits is not None:
            scale = F.lit(float(f"1e{metric.round_digits}"))
            value, depth = add_step(F.try_divide(F.rint(value * scale), scale), depth)
        results[metric.name] = value, depth

    df = wide
    for projection in projections:
        df = df.withColumns(projection)
    return df.select(
        *wide.columns, *[value.alias(name) for name, (value, _) in results.items()]
    )
