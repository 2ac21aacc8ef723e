"""Column expressions for the game's rules.  All run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold.schemas import ADMIN_KEYS, KEY_TO_DIRECTION, MOVE_KEYS, OPPOSITE, STEP


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_vocabulary(c: str | Column, words: list[str]) -> Column:
    """Exact, case-sensitive, untrimmed membership; false (never null) for null."""
    return F.coalesce(_c(c).isin(*words), F.lit(False))


def is_move_key(c: str | Column) -> Column:
    """True for exactly UP, DOWN, LEFT or RIGHT (null for null, which a filter drops).

    A plain ``IN`` so that filters on it reach the Parquet scan.
    """
    return _c(c).isin(*MOVE_KEYS)


def is_admin_key(c: str | Column) -> Column:
    """True for exactly SPACE (null for null, which a filter drops)."""
    return _c(c).isin(*ADMIN_KEYS)


def route_of(value: str | Column) -> Column:
    """Route of a raw key press: 'movement', 'admin' or 'dead_letter'."""
    return (
        F.when(is_move_key(value), F.lit("movement"))
        .when(is_admin_key(value), F.lit("admin"))
        .otherwise(F.lit("dead_letter"))
    )


def intended_direction(value: str | Column) -> Column:
    """UP to NORTH, DOWN to SOUTH, RIGHT to EAST, LEFT to WEST; null otherwise."""
    v = _c(value)
    expr = None
    for k, d in KEY_TO_DIRECTION.items():
        expr = F.when(v == k, F.lit(d)) if expr is None else expr.when(v == k, F.lit(d))
    return expr


def opposite_direction(direction: str | Column) -> Column:
    """NORTH and SOUTH, EAST and WEST are opposites; null for anything else."""
    d = _c(direction)
    expr = None
    for a, b in OPPOSITE.items():
        expr = F.when(d == a, F.lit(b)) if expr is None else expr.when(d == a, F.lit(b))
    return expr


def axis_of(direction: str | Column) -> Column:
    """'NS' for NORTH or SOUTH, 'EW' for EAST or WEST."""
    d = _c(direction)
    return F.when(d.isin("NORTH", "SOUTH"), F.lit("NS")).when(d.isin("EAST", "WEST"), F.lit("EW"))


def step_dx(direction: str | Column) -> Column:
    """x change of one step in ``direction`` (EAST +1, WEST -1, else 0)."""
    d = _c(direction)
    expr = None
    for k, (dx, _) in STEP.items():
        expr = F.when(d == k, F.lit(dx)) if expr is None else expr.when(d == k, F.lit(dx))
    return expr


def step_dy(direction: str | Column) -> Column:
    """y change of one step in ``direction`` (NORTH +1, SOUTH -1, else 0)."""
    d = _c(direction)
    expr = None
    for k, (_, dy) in STEP.items():
        expr = F.when(d == k, F.lit(dy)) if expr is None else expr.when(d == k, F.lit(dy))
    return expr


def next_status(prior: str | Column) -> Column:
    """Outcome of a SPACE command given the status it found.

    None or ENDED starts a game (INITIALIZING), RUNNING pauses, PAUSED resumes, and
    INITIALIZING or STARTED make the command illegal.  Other values give null.
    """
    p = _c(prior)
    return (
        F.when(p.isNull() | (p == "ENDED"), F.lit("INITIALIZING"))
        .when(p == "RUNNING", F.lit("PAUSED"))
        .when(p == "PAUSED", F.lit("RUNNING"))
        .when(p.isin("INITIALIZING", "STARTED"), F.lit("illegal"))
    )


def colour_of(busy: str | Column, kind: str | Column) -> Column:
    """GREEN for a busy SNAKE cell, WHITE for a busy WALL cell, BLACK when free."""
    b, k = _c(busy), _c(kind)
    return (
        F.when(~b, F.lit("BLACK"))
        .when(k == "SNAKE", F.lit("GREEN"))
        .when(k == "WALL", F.lit("WHITE"))
    )


def cell_message(x: str | Column, y: str | Column, busy: str | Column, kind: str | Column) -> Column:
    """Display message ``x-y-COLOUR`` with plain decimal coordinates."""
    return F.concat(
        _c(x).cast("string"), F.lit("-"), _c(y).cast("string"), F.lit("-"), colour_of(busy, kind)
    )


END_MESSAGE = "0-0-RED"
