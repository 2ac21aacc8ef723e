"""Explicit schemas, vocabularies and board constants.

Every log shares the envelope ``key string, seq bigint, sub bigint, ts timestamp``:
``key`` is the game id, ``(seq, sub)`` is the arrival order within a key (``seq`` is
comparable across logs, ``sub`` numbers rows derived from one cause) and ``ts`` is the
event time of the cause.  Schemas are given explicitly so that nothing is inferred.
"""

from __future__ import annotations

ENVELOPE = ["key", "seq", "sub", "ts"]
ORDER = ["seq", "sub"]

LOG_SCHEMAS = {
    "input_log": "key string, seq bigint, sub bigint, ts timestamp, value string",
    "status_log": "key string, seq bigint, sub bigint, ts timestamp, status string",
    "direction_log": "key string, seq bigint, sub bigint, ts timestamp, direction string",
    "entry_log": (
        "key string, seq bigint, sub bigint, ts timestamp, "
        "x int, y int, busy boolean, kind string"
    ),
    "tick_log": "key string, seq bigint, sub bigint, ts timestamp",
}

RAW_RECORDS_SCHEMA = (
    "rec_id bigint, topic string, kafka_partition int, kafka_offset bigint, "
    "msg_key string, ts timestamp, payload string"
)

TABLE_SCHEMAS = dict(LOG_SCHEMAS, raw_records=RAW_RECORDS_SCHEMA)

# Key presses that move the snake, and the one that starts, pauses or resumes a game.
MOVE_KEYS = ["UP", "DOWN", "LEFT", "RIGHT"]
ADMIN_KEYS = ["SPACE"]

# Game status vocabulary.
STATUSES = ["INITIALIZING", "PAUSED", "RUNNING", "STARTED", "ENDED"]

# Head directions, and the direction each movement key asks for.
DIRECTIONS = ["NORTH", "SOUTH", "WEST", "EAST"]
KEY_TO_DIRECTION = {"UP": "NORTH", "DOWN": "SOUTH", "RIGHT": "EAST", "LEFT": "WEST"}
OPPOSITE = {"NORTH": "SOUTH", "SOUTH": "NORTH", "EAST": "WEST", "WEST": "EAST"}
# One-cell step per direction: NORTH is y+1, SOUTH y-1, EAST x+1, WEST x-1 (no wrap).
STEP = {"NORTH": (0, 1), "SOUTH": (0, -1), "EAST": (1, 0), "WEST": (-1, 0)}

# Board entry kinds and display colours.
KINDS = ["SNAKE", "WALL"]

# Board size and the starting body, tail first: (10,2), (10,3), (10,4).
BOARD_WIDTH = 23
BOARD_HEIGHT = 17
SEED_BODY = [(10, 2), (10, 3), (10, 4)]

# Heartbeat period in milliseconds.
TICK_PERIOD_MS = 500

ENTRY_STRUCT = "struct<x:int,y:int,busy:boolean,kind:string>"
