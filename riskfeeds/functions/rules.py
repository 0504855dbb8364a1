"""Classification rules. The first matching rule wins, and NULL takes the last branch.

Each rule is data, rendered as a SQL CASE expression, so that the same rule serves
DataFrame code (through ``F.expr``) and the SQL text of the staging views. Substring
patterns are SQL LIKE patterns: case-sensitive, and '_' matches any one character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfeeds import catalogues

# (operator, operand or operands, label) in order, then the label for everything else.
SEVERITY_LEVEL = ([("<=", -8, "EXTREME"), ("<=", -5, "HIGH"), ("<=", -2, "MODERATE")], "LOW")
PRICE_CATEGORY = (
    [("LIKE", ("%crude%", "%oil%"), "OIL"), ("LIKE", ("%gas%",), "GAS"), ("LIKE", ("%usd_to%",), "CURRENCY")],
    "OTHER",
)
PRICE_TYPE = ([("=", catalogues.SOURCE_FX, "CURRENCY")], "COMMODITY")
ALERT_SEVERITY_SCORE = ([("=", "RED", 3), ("=", "ORANGE", 2), ("=", "GREEN", 1)], 0)
# NULL rain falls through to HEAVY and negative rain is LIGHT, as the rule reads.
PRECIPITATION_LEVEL = ([("=", 0, "DRY"), ("<", 5, "LIGHT"), ("<", 20, "MODERATE")], "HEAVY")
WIND_SEVERITY = ([(">", 90, "EXTREME"), (">", 60, "HIGH"), (">", 30, "MODERATE")], "LOW")
METRIC_CATEGORY = (
    [
        ("LIKE", ("%stocks%",), "INVENTORY"),
        ("LIKE", ("%production%",), "PRODUCTION"),
        ("LIKE", ("%utilization%",), "UTILIZATION"),
        ("LIKE", ("%imports%",), "IMPORTS"),
    ],
    "OTHER",
)
TRADE_VULNERABILITY = ([(">", 100, "EXTREME"), (">", 60, "HIGH"), (">", 30, "MODERATE")], "LOW")
EVENT_TYPE = ([("=", code, label) for code, label in catalogues.EVENT_ROOT_TYPES.items()], catalogues.OTHER_EVENT_TYPE)


def sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def case_sql(column: str, rule) -> str:
    branches, otherwise = rule
    parts = []
    for op, operand, label in branches:
        operands = operand if isinstance(operand, tuple) else (operand,)
        test = " OR ".join(f"{column} {op} {sql_literal(o)}" for o in operands)
        parts.append(f"WHEN {test} THEN {sql_literal(label)}")
    return f"CASE {' '.join(parts)} ELSE {sql_literal(otherwise)} END"


def case_column(column: str, rule) -> Column:
    return F.expr(case_sql(column, rule))


def event_type(root_code: Column) -> Column:
    """Disruption type from the exact root code text."""
    expr = None
    for _, code, label in EVENT_TYPE[0]:
        expr = F.when(root_code == code, label) if expr is None else expr.when(root_code == code, label)
    return expr.otherwise(EVENT_TYPE[1])
