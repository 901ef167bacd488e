"""Generate small test tables with many ties, duplicates, boundary values and malformed strings.

All data is synthetic, including the corrupted request bodies and messages. Values are sampled
from short lists so that collisions are frequent.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import EPOCH, iso_to_ms
from watchtally.schemas import DEVICE_TYPES, EVENT_FIELDS, EVENT_TYPES

# The last two strings sort differently by UTF-16 code unit than by code point.
EDGE_CASE_STRINGS = [
    "a",
    "A",
    "a ",
    "é",
    "é",
    'q"\\',
    "x:y,z",
    "line\nbreak",
    "￮",
    "\U0001f600",
]
USER_IDS = ["", "guest", "guest", "guest", *EDGE_CASE_STRINGS]
MOVIE_IDS = ["", "hit", "hit", "hit", "m1", "m2", "m3", "L" * 112, *EDGE_CASE_STRINGS]
SPECIAL_IDS = ["", "canary-0007", "test_event_1", "testXeventX"]
SESSION_IDS = ["", "s1", "s1", "s2", "S" * 300]
TYPES = [
    *EVENT_TYPES,
    *EVENT_TYPES[:4],
    "VIEW_STARTED",
    "VIEW_STARTED",
    "view_started",
    "",
]
DEVICES = [*DEVICE_TYPES, *DEVICE_TYPES, "tv", ""]
PROGRESS = [
    0,
    0,
    1,
    299,
    300,
    301,
    600,
    65_535,
    65_536,
    70_000,
    -1,
    -5,
    2**31 - 1,
    -(2**31),
]

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
DAY_OFFSETS = (0, 1, 2, 8, 18, 20, 21, 22, 26, 28, 29, 33, 40, 46)
DAYS = [date(2025, 2, 19) + timedelta(offset) for offset in DAY_OFFSETS]
TIMES_OF_DAY = [0, HOUR, 6 * HOUR, 12 * HOUR, 18 * HOUR, 23 * HOUR + 30 * MINUTE]
JITTER_MS = [0, 0, 0, 1, -1, MINUTE, MINUTE - 1, 30 * MINUTE, 30 * MINUTE + 1]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -DAY,
    1_741_000_000,
    iso_to_ms("2037-02-27T23:00"),
    iso_to_ms("1500-03-01"),
    iso_to_ms("9999-12-30"),
]
DELAYS = [0, 0, 0, 1, HOUR, DAY, 2 * DAY - 10 * MINUTE, 5 * DAY, 12 * DAY, -HOUR]

MALFORMED_JSON = [None, "", " ", "{", '{"user_id":"u"', "[]", '[{"user_id":"u"}]']
MALFORMED_JSON += ["7", '"x"', "a=1&b=2"]
INVALID_FIELD_VALUES = [
    5,
    "5",
    1.0,
    1.5,
    True,
    [],
    {"a": 1},
    None,
    "",
    2**31,
    -(2**31) - 1,
    2**63 - 1,
]
TIMESTAMP_STRINGS = [
    "0001-01-01T00:00:00Z",
    "1970-01-01T00:00:00.000999Z",
    "1970-01-01T00:00:00.001Z",
    "1970-01-01T03:00:00+03:00",
    "2025-03-09T02:30:00Z",
    "2025-03-12T00:00:00.123456789+23:59",
    "2025-03-12T23:59:59.9-00:30",
    "9999-12-31T23:59:59-05:00",
    "2025-02-29T00:00:00Z",
    "2025-03-12T24:00:00Z",
    "2025-03-12T10:00:60Z",
    "2025-03-12T10:00:00",
    "2025-03-12 10:00:00Z",
    "2025-03-12T10:00:00+0300",
    "2025-03-12T10:00:00.Z",
]
DATE_STRINGS = [
    None,
    "",
    " ",
    "2025-3-7",
    "2025-02-30",
    "0000-01-01",
    "2025-03-12\n",
    "２０２５-03-12",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = _generate_events(rng)
    return {
        "raw_events": events,
        "event_requests": _generate_requests(rng, events),
        "topic_messages": _generate_messages(rng, events),
        "consumer_offsets": [
            {"group_name": "store_loader", "partition_id": 0, "next_offset": 1_000_001},
            {"group_name": "store_loader", "partition_id": 1, "next_offset": 10**12},
            {"group_name": "store_loader", "partition_id": 7, "next_offset": 3},
            {"group_name": "Store_Loader", "partition_id": 2, "next_offset": 500_000},
        ],
        "recompute_calls": _generate_calls(rng, events),
        **_generate_stored_results(rng),
    }


def _generate_events(rng: random.Random) -> list[dict]:
    def generate_random_event(**overrides) -> dict:
        sampled_ms = (
            iso_to_ms(rng.choice(DAYS).isoformat())
            + rng.choice(TIMES_OF_DAY)
            + rng.choice(JITTER_MS)
        )
        row = {
            "event_id": rng.choice([*SPECIAL_IDS, *[None] * 12]),
            "user_id": rng.choice(USER_IDS),
            "movie_id": rng.choice(MOVIE_IDS),
            "event_type": rng.choice(TYPES),
            "timestamp_ms": sampled_ms,
            "device_type": rng.choice(DEVICES),
            "session_id": rng.choice(SESSION_IDS),
            "progress_seconds": rng.choice(PROGRESS),
        } | overrides
        if row["event_id"] is None:
            row["event_id"] = f"e{rng.randrange(2_000)}"
        sent_ms = (
            row["timestamp_ms"]
            if row["timestamp_ms"] not in EDGE_CASE_TIMESTAMPS
            else sampled_ms
        )
        return row | {
            "stored_at": EPOCH + timedelta(milliseconds=sent_ms + rng.choice(DELAYS))
        }

    noon_ms = iso_to_ms("2025-03-12T12:00")
    events = [generate_random_event() for _ in range(900)]
    events += [
        generate_random_event(user_id=f"u{i % 90}", session_id=f"t{rng.randrange(400)}")
        for i in range(400)
    ]
    events += [
        generate_random_event(user_id="guest", movie_id="hit", session_id="s1")
        for _ in range(400)
    ]
    for edge_case_ms in EDGE_CASE_TIMESTAMPS * 3:
        events.append(
            generate_random_event(
                timestamp_ms=edge_case_ms, user_id=rng.choice(["a", "u1", "old"])
            )
        )
    # A burst of events across an hour boundary, and a visit spanning several days.
    for _ in range(40):
        events.append(
            generate_random_event(
                user_id="bot", timestamp_ms=noon_ms + rng.randrange(-45, 45) * 999
            )
        )
    events += [
        generate_random_event(user_id="owl", timestamp_ms=noon_ms + step * 30 * MINUTE)
        for step in range(200)
    ]
    # A movie whose metric name exceeds the length limit, and a month containing only test events.
    events += [
        generate_random_event(
            movie_id="L" * 113, event_type="VIEW_STARTED", timestamp_ms=noon_ms + DAY
        )
    ] * 30
    events += [
        generate_random_event(
            event_id="test_event_2", timestamp_ms=iso_to_ms("2025-01-15")
        )
    ]
    for event in rng.sample(events, 200):
        events.append(
            event | {"stored_at": event["stored_at"] + timedelta(rng.choice([0, 9]))}
        )
    return events


def _fuzz_json(rng: random.Random, fields: dict) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_JSON)
    fields = dict(fields)
    for name in rng.sample(sorted(fields), rng.choice([0, 0, 0, 1, 1, 2])):
        if rng.random() < 0.4:
            del fields[name]
        else:
            fields[name] = rng.choice(INVALID_FIELD_VALUES)
    if rng.random() < 0.2:
        fields[rng.choice(["player", "a.b", "a/b", "ü"])] = rng.choice(
            INVALID_FIELD_VALUES
        )
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_requests(rng: random.Random, events: list[dict]) -> list[dict]:
    requests = []
    for index, event in enumerate(rng.choices(events, k=900)):
        fields = {name: event[name] for name in EVENT_FIELDS if name != "timestamp_ms"}
        timestamp_iso = (
            EPOCH + timedelta(milliseconds=event["timestamp_ms"])
        ).isoformat() + "Z"
        fields["timestamp"] = (
            rng.choice(TIMESTAMP_STRINGS) if rng.random() < 0.2 else timestamp_iso
        )
        received_at = event["stored_at"] + timedelta(microseconds=rng.choice([0, 999]))
        requests.append(
            {
                "request_id": index * 7 % 901,
                "received_at": received_at,
                "body": _fuzz_json(rng, fields),
            }
        )
    return requests


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    return [
        {
            "partition_id": rng.randrange(3),
            "message_offset": index * 3_000,
            "message_time": event["stored_at"]
            + timedelta(microseconds=rng.choice([0, 1, 999])),
            "message_key": rng.choice([event["user_id"], event["user_id"], None]),
            "message_value": _fuzz_json(
                rng, {name: event[name] for name in EVENT_FIELDS}
            ),
        }
        for index, event in enumerate(rng.choices(events, k=900))
    ]


def _generate_calls(rng: random.Random, events: list[dict]) -> list[dict]:
    date_texts = [
        *DATE_STRINGS,
        "1969-12-31",
        "2024-02-29",
        *[day.isoformat() for day in DAYS] * 4,
    ]
    return [
        {
            "call_id": index,
            "called_at": rng.choice(events)["stored_at"],
            "date_text": date_text,
        }
        for index, date_text in enumerate(date_texts)
    ]


def _generate_stored_results(rng: random.Random) -> dict[str, list[dict]]:
    days = [
        *DAYS[:-2],
        date(2025, 2, 26),
        date(2025, 3, 5),
        date(2025, 3, 21),
        date(2024, 12, 31),
    ]
    timestamps = [
        datetime(2025, 3, 19, 23, 59, 59),
        datetime(2025, 3, 20),
        datetime(2025, 3, 25),
    ]
    metric_values = [0.0, 0.0078125, 0.0015625, -0.0000005, 1 / 3, 2.5] * 8 + [
        1e12,
        float("nan"),
    ]
    metric_names = ["DAU", "dau", "conversion", "retention_D1", "retention_D7"]
    metric_names += [
        f"top_movie_views:{movie_id}" for movie_id in sorted(set(MOVIE_IDS))
    ]

    def generate_random_rows(
        num_rows: int, date_column: str, **choices: list
    ) -> list[dict]:
        choices |= {date_column: days, "computed_at": timestamps}
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(num_rows)
        ]

    counts = [0, 1, 2, 2, 30]
    return {
        "stored_day_metrics": generate_random_rows(
            35,
            "metric_date",
            dau=counts,
            avg_view_time=metric_values,
            view_started=counts,
            view_finished=counts,
            conversion=metric_values,
        ),
        "stored_top_movies": generate_random_rows(
            900,
            "metric_date",
            movie_id=[*MOVIE_IDS[1:] * 6, "L" * 113],
            view_count=counts,
        ),
        "stored_retention": generate_random_rows(
            200,
            "cohort_date",
            days_since=[0, 1, 1, 2, 7],
            cohort_size=counts,
            returning_users=counts,
            retention=metric_values,
        ),
        "stored_metric_values": [
            {
                "metric_date": day,
                "metric_name": metric_name,
                "metric_value": rng.choice(
                    [None, Decimal(2), Decimal("-999999999999.999999")]
                ),
                "computed_at": rng.choice(
                    [None, datetime(2025, 3, 1, 1, 2, 3, 456_789), *timestamps]
                ),
            }
            for day in days
            for metric_name in metric_names
            if rng.random() < 0.7
        ],
    }
