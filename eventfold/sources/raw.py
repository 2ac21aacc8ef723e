"""Decoding raw topic records into typed rows, quarantining the rest, and encoding.

Raw records carry a topic, a Kafka position (partition, offset), a message key and a
JSON payload.  A redelivered message (same topic, partition and offset) counts once,
keeping the smallest ``rec_id``.  Payloads are parsed once into Spark's VARIANT type,
which keeps JSON types exactly, so a rule such as "x is an integer JSON number" is a
type test (``schema_of_variant``) rather than a lenient cast: ``"5"``, ``5.0`` and
``true`` are not integers.  Every check is a built-in column expression; nothing runs
in Python.

Each topic has an ordered list of rules; the first rule a record breaks is its
quarantine reason.  A null payload is a delete (or, for tick topics, skipped) and
never quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.transforms import distinct_rows
from eventfold.schemas import DIRECTIONS, ENTRY_STRUCT, KINDS, STATUSES

ENTRY_TOPICS = ["game_table_entries", "position_usage"]
CHANGELOG_TOPICS = {"game_status": STATUSES, "head_direction": DIRECTIONS}
TICK_TOPIC = "game_ticks"
QUEUE_TOPIC = "snake_entries"
ENRICHED_TOPIC = "process_tick"
ALL_TOPICS = ENTRY_TOPICS + list(CHANGELOG_TOPICS) + [TICK_TOPIC, QUEUE_TOPIC, ENRICHED_TOPIC]

# SQL checks.  The same rules written with DuckDB's JSON functions.
_MSGS = """
WITH m AS (SELECT * FROM raw_records
           QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY rec_id) = 1),
p AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j,
             CASE WHEN json_valid(msg_key) AND json_type(msg_key) = 'OBJECT' THEN msg_key END AS k
      FROM m)
"""


def _sql_int(j: str, path: str) -> str:
    return (f"(coalesce(json_type({j}, '{path}') IN ('UBIGINT', 'BIGINT'), false) "
            f"AND TRY_CAST(json_extract_string({j}, '{path}') AS INTEGER) IS NOT NULL)")


def _sql_entry(j: str, prefix: str = "$") -> str:
    return (f"(coalesce(json_type({j}, '{prefix}') = 'OBJECT', false) "
            f"AND coalesce(json_type({j}, '{prefix}.position') = 'OBJECT', false) "
            f"AND {_sql_int(j, prefix + '.position.x')} AND {_sql_int(j, prefix + '.position.y')} "
            f"AND coalesce(json_type({j}, '{prefix}.busy') = 'BOOLEAN', false) "
            f"AND coalesce(json_type({j}, '{prefix}.type') = 'VARCHAR', false) "
            f"AND coalesce(json_extract_string({j}, '{prefix}.type') IN ('SNAKE', 'WALL'), false))")


_SQL_KEY_OK = (f"(k IS NOT NULL AND coalesce(json_type(k, '$.position') = 'OBJECT', false) "
               f"AND {_sql_int('k', '$.position.x')} AND {_sql_int('k', '$.position.y')} "
               f"AND coalesce(json_type(k, '$.gameId') = 'VARCHAR', false))")

_SQL_VALID = {
    "game_table_entries": _sql_entry("j"),
    "position_usage": f"({_SQL_KEY_OK} AND {_sql_entry('j')})",
    "game_status": ("coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') IN "
                    "('INITIALIZING', 'PAUSED', 'RUNNING', 'STARTED', 'ENDED'), false)"),
    "head_direction": ("coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') IN "
                       "('NORTH', 'SOUTH', 'WEST', 'EAST'), false)"),
    "game_ticks": "coalesce(json_type(j, '$.occuredAt') IN ('UBIGINT', 'BIGINT'), false)",
    "snake_entries": ("(coalesce(json_type(j, '$.entries') = 'ARRAY', false) AND "
                      "coalesce(list_bool_and(list_transform(json_extract(j, '$.entries[*]'), lambda e: "
                      + _sql_entry("e") + ")), true))"),
    "process_tick": ("(coalesce(json_type(j, '$.gameId') = 'VARCHAR', false) "
                     "AND coalesce(json_type(j, '$.gameTick') = 'OBJECT', false) "
                     "AND coalesce(json_type(j, '$.gameTick.occuredAt') IN ('UBIGINT', 'BIGINT'), false) "
                     "AND coalesce(json_type(j, '$.headDirection') = 'VARCHAR' AND "
                     "json_extract_string(j, '$.headDirection') IN ('NORTH', 'SOUTH', 'WEST', 'EAST'), false) "
                     f"AND {_sql_entry('j', '$.snakeHead')} AND {_sql_entry('j', '$.snakeTail')})"),
}


def _sql_entry_struct(j: str, prefix: str = "$") -> str:
    return (f"struct_pack(x := CAST(json_extract_string({j}, '{prefix}.position.x') AS INTEGER), "
            f"y := CAST(json_extract_string({j}, '{prefix}.position.y') AS INTEGER), "
            f"busy := CAST(json_extract_string({j}, '{prefix}.busy') AS BOOLEAN), "
            f"kind := json_extract_string({j}, '{prefix}.type'))")


DECODE_ENTRIES_SQL = _MSGS + f"""
SELECT rec_id, topic,
       CASE WHEN topic = 'position_usage' THEN json_extract_string(k, '$.gameId') ELSE msg_key END AS game_id, ts,
       CASE WHEN payload IS NOT NULL THEN CAST(json_extract_string(j, '$.position.x') AS INTEGER) END AS x,
       CASE WHEN payload IS NOT NULL THEN CAST(json_extract_string(j, '$.position.y') AS INTEGER) END AS y,
       CASE WHEN payload IS NOT NULL THEN CAST(json_extract_string(j, '$.busy') AS BOOLEAN) END AS busy,
       CASE WHEN payload IS NOT NULL THEN json_extract_string(j, '$.type') END AS kind,
       payload IS NULL AS deleted
FROM p
WHERE (topic = 'game_table_entries' AND (payload IS NULL OR {_SQL_VALID['game_table_entries']}))
   OR (topic = 'position_usage' AND {_SQL_KEY_OK} AND (payload IS NULL OR {_sql_entry('j')}))
"""

DECODE_CHANGELOGS_SQL = _MSGS + f"""
SELECT rec_id, topic, msg_key AS game_id, ts,
       CASE WHEN payload IS NOT NULL THEN json_extract_string(j, '$.type') END AS value,
       payload IS NULL AS deleted
FROM p
WHERE (topic = 'game_status' AND (payload IS NULL OR {_SQL_VALID['game_status']}))
   OR (topic = 'head_direction' AND (payload IS NULL OR {_SQL_VALID['head_direction']}))
"""

DECODE_TICKS_SQL = _MSGS + f"""
SELECT rec_id, msg_key AS game_id, ts, epoch_ms(CAST(json_extract_string(j, '$.occuredAt') AS BIGINT)) AS occurred_at
FROM p WHERE topic = 'game_ticks' AND payload IS NOT NULL AND {_SQL_VALID['game_ticks']}
"""

DECODE_QUEUES_SQL = _MSGS + f"""
SELECT rec_id, msg_key AS game_id, ts,
       CASE WHEN payload IS NOT NULL THEN
         list_transform(json_extract(j, '$.entries[*]'), lambda e: {_sql_entry_struct('e')}) END AS entries,
       payload IS NULL AS deleted
FROM p WHERE topic = 'snake_entries' AND (payload IS NULL OR {_SQL_VALID['snake_entries']})
"""

DECODE_ENRICHED_TICKS_SQL = _MSGS + f"""
SELECT rec_id, msg_key, json_extract_string(j, '$.gameId') AS game_id, ts,
       epoch_ms(CAST(json_extract_string(j, '$.gameTick.occuredAt') AS BIGINT)) AS occurred_at,
       json_extract_string(j, '$.headDirection') AS direction,
       {_sql_entry_struct('j', '$.snakeHead')} AS head, {_sql_entry_struct('j', '$.snakeTail')} AS tail
FROM p WHERE topic = 'process_tick' AND payload IS NOT NULL AND {_SQL_VALID['process_tick']}
"""

QUARANTINE_PAYLOADS_SQL = _MSGS + "SELECT rec_id, topic, kafka_partition, kafka_offset, msg_key, ts, payload FROM p\n" + \
    "WHERE payload IS NOT NULL AND (j IS NULL OR NOT CASE topic\n" + \
    "\n".join(f"  WHEN '{t}' THEN {cond}" for t, cond in _SQL_VALID.items()) + "\n  ELSE false END)\n"


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset), the smallest rec_id kept.

    An aggregate with a partial step, so redeliveries collapse before the shuffle.
    """
    rest = [c for c in raw.columns if c not in ("topic", "kafka_partition", "kafka_offset", "rec_id")]
    best = F.min(F.struct("rec_id", *rest)).alias("_m")
    return raw.groupBy("topic", "kafka_partition", "kafka_offset").agg(best).select(
        F.col("_m.rec_id").alias("rec_id"), "topic", "kafka_partition", "kafka_offset", *[F.col(f"_m.{c}").alias(c) for c in rest]
    )


MOST_MILLIS = (2**63 - 1) // 1000


def _json(text: Column) -> Column:
    """Parse JSON text into a variant; null when it is not one JSON object.

    The parser stops after the first value it finds, so the text is parsed inside an array and
    inside an object, each with a last element of its own: text that ends early or goes on
    after its object breaks at least one of them, since it can't close both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",1]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')))
    last = F.try_variant_get(listed, "$[1]", "int").isNotNull() & F.try_variant_get(listed, "$[2]", "variant").isNull()
    alone = last & F.try_variant_get(named, "$.end", "int").isNotNull()
    value = F.try_variant_get(listed, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(_type(v, path).startswith("OBJECT"), F.lit(False))


def is_int(v: Column, path: str) -> Column:
    """An integer JSON number that fits a 32-bit int."""
    return F.coalesce(
        (_type(v, path) == "BIGINT") & F.try_variant_get(v, path, "int").isNotNull(), F.lit(False)
    )


def is_long(v: Column, path: str) -> Column:
    """An integer JSON number that fits a 64-bit long."""
    return F.coalesce(_type(v, path) == "BIGINT", F.lit(False))


def is_time(v: Column, path: str) -> Column:
    """Milliseconds after the epoch that a timestamp of microseconds can hold."""
    return F.coalesce(F.abs(F.try_variant_get(v, path, "decimal(20, 0)")) <= MOST_MILLIS, F.lit(False))


def is_bool(v: Column, path: str) -> Column:
    return F.coalesce(_type(v, path) == "BOOLEAN", F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(_type(v, path) == "STRING", F.lit(False))


def is_word(v: Column, path: str, words: list[str]) -> Column:
    """A JSON string exactly in ``words`` (case-sensitive)."""
    return is_string(v, path) & F.coalesce(F.variant_get(v, path, "string").isin(*words), F.lit(False))


def entry_rules(v: Column, prefix: str = "$") -> list[tuple[str, Column]]:
    """Rules of a board entry object: position with integer x and y, boolean busy and
    type SNAKE or WALL; extra fields are ignored."""
    return [
        (f"{prefix}: not an object", is_object(v, prefix)),
        (f"{prefix}.position: not an object", is_object(v, f"{prefix}.position")),
        (f"{prefix}.position.x: not an integer", is_int(v, f"{prefix}.position.x")),
        (f"{prefix}.position.y: not an integer", is_int(v, f"{prefix}.position.y")),
        (f"{prefix}.busy: not a boolean", is_bool(v, f"{prefix}.busy")),
        (f"{prefix}.type: not SNAKE or WALL", is_word(v, f"{prefix}.type", KINDS)),
    ]


def entry_value(v: Column, prefix: str = "$") -> Column:
    """The typed entry ``struct<x, y, busy, kind>`` of a valid entry object."""
    return F.struct(
        F.variant_get(v, f"{prefix}.position.x", "int").alias("x"),
        F.variant_get(v, f"{prefix}.position.y", "int").alias("y"),
        F.variant_get(v, f"{prefix}.busy", "boolean").alias("busy"),
        F.variant_get(v, f"{prefix}.type", "string").alias("kind"),
    )


def _entry_ok(e: Column) -> Column:
    ok = F.lit(True)
    for _, rule in entry_rules(e):
        ok = ok & rule
    return ok


def cell_key_rules(k: Column) -> list[tuple[str, Column]]:
    """Rules of a composite cell key: position with integer x and y, string gameId."""
    return [
        ("msg_key: not a JSON object", k.isNotNull() & is_object(k)),
        ("msg_key.position: not an object", is_object(k, "$.position")),
        ("msg_key.position.x: not an integer", is_int(k, "$.position.x")),
        ("msg_key.position.y: not an integer", is_int(k, "$.position.y")),
        ("msg_key.gameId: not a string", is_string(k, "$.gameId")),
    ]


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(~rule, F.lit(label)) for label, rule in rules], F.lit(None).cast("string"))


def topic_rules(topic: str, v: Column, k: Column) -> list[tuple[str, Column]]:
    """The ordered payload rules of ``topic`` (``v`` is the parsed payload, ``k`` the
    parsed message key)."""
    parsed = [("payload: not a JSON object", v.isNotNull() & is_object(v))]
    if topic in ENTRY_TOPICS:
        rules = parsed + entry_rules(v)[1:]
        if topic == "position_usage":
            rules = cell_key_rules(k) + rules
        return rules
    if topic in CHANGELOG_TOPICS:
        return parsed + [("type: not in vocabulary", is_word(v, "$.type", CHANGELOG_TOPICS[topic]))]
    if topic == TICK_TOPIC:
        return parsed + [("occuredAt: not an integer", is_long(v, "$.occuredAt")), ("occuredAt: out of range", is_time(v, "$.occuredAt"))]
    if topic == QUEUE_TOPIC:
        elements = F.variant_get(v, "$.entries", "array<variant>")
        return parsed + [
            ("entries: not an array", F.coalesce(_type(v, "$.entries").startswith("ARRAY"), F.lit(False))),
            ("entries: a bad element", F.coalesce(F.forall(elements, _entry_ok), F.lit(False))),
        ]
    if topic == ENRICHED_TOPIC:
        return (
            parsed
            + [
                ("gameId: not a string", is_string(v, "$.gameId")),
                ("gameTick: not an object", is_object(v, "$.gameTick")),
                ("gameTick.occuredAt: not an integer", is_long(v, "$.gameTick.occuredAt")),
                ("gameTick.occuredAt: out of range", is_time(v, "$.gameTick.occuredAt")),
                ("headDirection: not a direction", is_word(v, "$.headDirection", DIRECTIONS)),
            ]
            + entry_rules(v, "$.snakeHead")
            + entry_rules(v, "$.snakeTail")
        )
    raise ValueError(f"unknown topic {topic!r}")


def _parsed(raw: DataFrame, topics: list[str]) -> DataFrame:
    """Distinct messages with their parsed payload and key.

    The parsed values come out of a generator.  As plain columns, Spark would copy their
    expressions into every filter, and parse each text again for every rule.
    """
    msgs = distinct_messages(raw.filter(F.col("topic").isin(*topics)))
    key = F.when(F.col("topic") == "position_usage", _json(F.col("msg_key")))
    return msgs.select("*", F.inline(F.array(F.struct(_json(F.col("payload")).alias("_v"), key.alias("_k")))))


def _reason(topic: str) -> Column:
    return _first_failure(topic_rules(topic, F.col("_v"), F.col("_k")))


def _key_ok(topic: str) -> Column:
    if topic == "position_usage":
        ok = F.lit(True)
        for _, rule in cell_key_rules(F.col("_k")):
            ok = ok & rule
        return ok
    return F.col("msg_key").isNotNull()


#: Where a message lies in its topic; decoders add it on request.
POSITION = ["kafka_partition", "kafka_offset"]


def decode_cell_usage(raw: DataFrame) -> DataFrame:
    """Cell-usage records by the cell their key names, with each message's position.

    ``busy`` is null for a delete.
    """
    p = _parsed(raw, ["position_usage"])
    delete = F.col("payload").isNull()
    k = F.col("_k")
    return p.filter(_key_ok("position_usage") & (delete | _reason("position_usage").isNull())).select(
        *POSITION, F.variant_get(k, "$.gameId", "string").alias("game_id"),
        F.variant_get(k, "$.position.x", "int").alias("x"), F.variant_get(k, "$.position.y", "int").alias("y"),
        F.when(~delete, F.variant_get(F.col("_v"), "$.busy", "boolean")).alias("busy"),
    )


def judged_entries(raw: DataFrame) -> DataFrame:
    """Distinct board-entry and cell-usage messages, each parsed and judged once.

    ``reason`` is the first rule that a payload breaks, ``game_id`` is null where the key is not
    valid, and ``entry`` holds the values of a valid message.
    """
    by_topic = lambda find: F.coalesce(*(F.when(F.col("topic") == topic, find(topic)) for topic in ENTRY_TOPICS))
    judged = _parsed(raw, ENTRY_TOPICS).withColumns({"reason": by_topic(_reason), "_named": by_topic(_key_ok)})
    game = F.when(F.col("topic") == "position_usage", F.variant_get(F.col("_k"), "$.gameId", "string")).otherwise(F.col("msg_key"))
    valid = F.col("_named") & F.col("payload").isNotNull() & F.col("reason").isNull()
    return judged.select(
        "rec_id", "topic", *POSITION, "msg_key", "ts", "payload", "reason",
        F.when(F.col("_named"), game).alias("game_id"), F.when(valid, entry_value(F.col("_v"))).alias("entry"),
    )


def valid_entries(judged: DataFrame, keep_position: bool = False) -> DataFrame:
    """The typed rows of ``judged_entries``, deletes included."""
    delete = F.col("payload").isNull()
    return judged.filter(F.col("game_id").isNotNull() & (delete | F.col("reason").isNull())).select(
        "rec_id", "topic", *(POSITION if keep_position else []), "game_id", "ts", "entry.*", delete.alias("deleted")
    )


def decode_entries(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Board-entry and cell-usage records as typed rows, deletes included.

    For cell usage the game id comes from the JSON cell key, otherwise it is the
    message key.  A null payload with a valid key is a delete with null values.
    ``keep_position`` also keeps each message's partition and offset.
    """
    return valid_entries(judged_entries(raw), keep_position)


def decode_changelogs(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Status and direction records as typed changelog rows; a null payload deletes."""
    position = POSITION if keep_position else []
    out = None
    for topic in CHANGELOG_TOPICS:
        p = _parsed(raw, [topic])
        delete = F.col("payload").isNull()
        rows = p.filter(delete | _reason(topic).isNull()).select(
            "rec_id", "topic", *position, F.col("msg_key").alias("game_id"), "ts",
            F.when(~delete, F.variant_get(F.col("_v"), "$.type", "string")).alias("value"),
            delete.alias("deleted"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def decode_ticks(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Tick records as typed tick times (``occuredAt`` milliseconds after the epoch)."""
    position = POSITION if keep_position else []
    p = _parsed(raw, [TICK_TOPIC])
    return p.filter(F.col("payload").isNotNull() & _reason(TICK_TOPIC).isNull()).select(
        "rec_id", *position, F.col("msg_key").alias("game_id"), "ts",
        F.timestamp_millis(F.variant_get(F.col("_v"), "$.occuredAt", "long")).alias("occurred_at"),
    )


def decode_queues(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Snake-queue records as an ordered array of typed entries; null deletes."""
    position = POSITION if keep_position else []
    p = _parsed(raw, [QUEUE_TOPIC])
    delete = F.col("payload").isNull()
    entries = F.transform(F.variant_get(F.col("_v"), "$.entries", "array<variant>"), lambda e: entry_value(e))
    return p.filter(delete | _reason(QUEUE_TOPIC).isNull()).select(
        "rec_id", *position, F.col("msg_key").alias("game_id"), "ts",
        F.when(~delete, entries).cast(f"array<{ENTRY_STRUCT}>").alias("entries"),
        delete.alias("deleted"),
    )


def decode_enriched_ticks(raw: DataFrame) -> DataFrame:
    """Enriched tick commands: game, tick time, direction, head and tail entries."""
    p = _parsed(raw, [ENRICHED_TOPIC])
    v = F.col("_v")
    return p.filter(F.col("payload").isNotNull() & _reason(ENRICHED_TOPIC).isNull()).select(
        "rec_id", "msg_key",
        F.variant_get(v, "$.gameId", "string").alias("game_id"), "ts",
        F.timestamp_millis(F.variant_get(v, "$.gameTick.occuredAt", "long")).alias("occurred_at"),
        F.variant_get(v, "$.headDirection", "string").alias("direction"),
        entry_value(v, "$.snakeHead").alias("head"),
        entry_value(v, "$.snakeTail").alias("tail"),
    )


def quarantine_payloads(raw: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Every distinct message that breaks its topic's rules, with the first broken
    rule as reason.  Null payloads never land here."""
    topics = topics or ALL_TOPICS
    reason = F.coalesce(*(F.when(F.col("topic") == topic, _reason(topic)) for topic in topics))
    return broken_messages(_parsed(raw, topics).filter(F.col("payload").isNotNull()).withColumn("reason", reason))


def broken_messages(judged: DataFrame) -> DataFrame:
    """The messages whose payload breaks a rule, as they came and with the ``reason``."""
    return judged.filter(F.col("payload").isNotNull() & F.col("reason").isNotNull()).select(
        "rec_id", "topic", "kafka_partition", "kafka_offset", "msg_key", "ts", "payload", "reason"
    )


def entry_payload(x: Column, y: Column, busy: Column, kind: Column) -> Column:
    """JSON text of a board entry: ``{"position":{"x":..,"y":..},"busy":..,"type":..}``."""
    return F.to_json(F.struct(F.struct(x.alias("x"), y.alias("y")).alias("position"), busy.alias("busy"), kind.alias("type")))


def encode_entries(entries: DataFrame) -> DataFrame:
    """Board entries as keyed JSON messages for the entry topic, one per distinct row."""
    return distinct_rows(entries).select(
        "key", "seq", "sub", F.col("key").alias("msg_key"),
        entry_payload(F.col("x"), F.col("y"), F.col("busy"), F.col("kind")).alias("payload"),
    )


def encode_occupancy(occupancy: DataFrame) -> DataFrame:
    """Current cell occupancy as JSON messages under composite cell keys."""
    cell_key = F.to_json(F.struct(F.struct(F.col("x").alias("x"), F.col("y").alias("y")).alias("position"), F.col("key").alias("gameId")))
    return occupancy.select(
        "key", "x", "y", cell_key.alias("msg_key"),
        entry_payload(F.col("x"), F.col("y"), F.col("busy"), F.col("kind")).alias("payload"),
    )
