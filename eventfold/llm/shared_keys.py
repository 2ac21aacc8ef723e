"""Joining facts about keys back to rows when a few keys hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.staging import stage

#: No task gets more than about this share of all rows for one key.
SHARES = 1000


def look_up(rows: DataFrame, facts: DataFrame, keys: list[str], spread: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``facts``, which has one row for each key with its number ``n`` of rows.

    A key that holds over a thousandth of the rows is split into parts by the hash of the
    column ``spread``, and its facts are copied to each part.  Such keys are fewer than 1,000,
    whatever the input, so the table that lists them is broadcast.
    """
    facts = stage(facts, "facts")
    total = facts.agg(F.sum("n")).first()[0] or 1
    parts = F.ceil(F.col("n") * SHARES / total)
    large = facts.filter(parts > 1).select(*keys, parts.alias("_parts"))
    rows = rows.join(F.broadcast(large), keys, "left")
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    facts = facts.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("n")
    return rows.join(facts.hint("merge"), [*keys, "_part"], how).drop("_part")
