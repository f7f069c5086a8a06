"""A small test dataset covering edge cases. All ids, ratings and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

# Ids that differ only in case, whitespace or Unicode normalization, or sort differently in UTF-16.
EDGE_CASE_IDS = [
    " u1",
    "u1 ",
    "U1",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "x" * 440,
]
USERS = [f"u{n}" for n in range(1200)] + EDGE_CASE_IDS
BOT_USER_ID = "bot"

# Business id -> (fraction of users who rate it, weight of the user's preference in the rating).
POPULAR_BUSINESSES = {
    "hub": (0.9, 1.0),
    "cafe": (0.6, 0.8),
    "diner": (0.55, 0.6),
    "grill": (0.5, 0.9),
    "inn": (0.45, 0.1),
    "pub": (0.32, 0.7),
    "contrary": (0.5, -1.0),
}
LONG_TAIL_BUSINESSES = [f"b{n}" for n in range(70)] + EDGE_CASE_IDS
EDGE_CASE_STARS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5, 10.0]
BASE_TIMESTAMP = datetime(2024, 3, 1)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    businesses = [*POPULAR_BUSINESSES, *LONG_TAIL_BUSINESSES, "perfect"]
    return {
        "train_ratings": _add_line_numbers(rng, _generate_training_ratings(rng)),
        "val_ratings": _add_line_numbers(rng, _generate_holdout_ratings(rng, 600)),
        "test_pairs": _add_line_numbers(
            rng, [row[:2] for row in _generate_holdout_ratings(rng, 600)]
        ),
        "user_profiles": _add_line_numbers(rng, _profiles(rng, [*USERS, BOT_USER_ID])),
        "business_profiles": _add_line_numbers(rng, _profiles(rng, businesses)),
        "rating_feed": _generate_events(rng),
        "rating_lines": _split_into_files(
            rng, "user,business,stars", _generate_csv_lines(rng, 3)
        ),
        "pair_lines": _split_into_files(
            rng, "user,business", _generate_csv_lines(rng, 2)
        ),
        "user_lines": _split_into_files(
            rng, "{}", _generate_json_lines(rng, USERS[:80], "user_id", "average_stars")
        ),
        "business_lines": _split_into_files(
            rng, "[]", _generate_json_lines(rng, businesses, "business_id", "stars")
        ),
    }


def _add_line_numbers(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend sparse, unordered line numbers that may be negative or exceed 32 bits."""
    line_numbers = rng.sample(range(-(2**31), 2**34), len(rows))
    return [(line_no, *row) for line_no, row in zip(line_numbers, rows)]


def _sample_stars(rng: random.Random, bias: float = 0.0) -> float:
    return float(min(5, max(1, int(3.5 + bias + rng.gauss(0, 1)))))


def _generate_training_ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for user in USERS:
        preference = rng.gauss(0, 1)
        for business, (rater_fraction, weight) in POPULAR_BUSINESSES.items():
            if rng.random() < rater_fraction:
                rows.append((user, business, _sample_stars(rng, preference * weight)))
    rows += [(user, "perfect", 5.0) for user in USERS[::2]]

    active_users = USERS[-40:]
    pairs = [
        (user, b)
        for b in LONG_TAIL_BUSINESSES
        for user in rng.sample(active_users, rng.randint(1, 9))
    ]
    pairs += [(user, f"copy{n}") for n in range(14) for user in USERS[:3]]
    pairs += [(user, f"near-copy{n}") for n in range(4) for user in USERS[:4]]
    pairs += [
        (user, f"chain{n * 7 % 12}")
        for n in range(12)
        for user in USERS[10 + n : 13 + n]
    ]
    pairs += [
        (f"twin{n}", b)
        for n in range(7)
        for b in LONG_TAIL_BUSINESSES[: 10 + max(0, n - 3)]
    ]
    pairs += [
        (BOT_USER_ID, business)
        for business in [
            *POPULAR_BUSINESSES,
            *LONG_TAIL_BUSINESSES[20:],
            *["cafe"] * 60,
        ]
    ]
    pairs += [row[:2] for row in rng.sample(rows, 150)]
    pairs += [(None, "hub"), ("u1", None), (None, None), ("", "hub"), ("u2", "")]
    rows += [(*pair, _sample_stars(rng)) for pair in pairs]
    rows += [(*pair, rng.choice(EDGE_CASE_STARS)) for *pair, _ in rng.sample(rows, 80)]
    return [*rows, ("starless", "unstarred", None)]


def _generate_holdout_ratings(rng: random.Random, n_rows: int) -> list[tuple]:
    users = [*USERS, *[BOT_USER_ID, "newcomer", "stranger", "starless", None] * 30]
    businesses = [
        *LONG_TAIL_BUSINESSES,
        *[*POPULAR_BUSINESSES, "perfect"] * 20,
        *["opening", "unstarred", None] * 8,
    ]
    pairs = [(rng.choice(users), rng.choice(businesses)) for _ in range(n_rows)]
    pairs += [
        *rng.sample(pairs, 30),
        ("newcomer", "opening"),
        (BOT_USER_ID, "cafe"),
        (BOT_USER_ID, "hub"),
    ]
    return [
        (
            *pair,
            _sample_stars(rng) if rng.random() > 0.05 else rng.choice(EDGE_CASE_STARS),
        )
        for pair in pairs
    ]


def _profiles(rng: random.Random, ids: list[str]) -> list[tuple]:
    profile_ids = [
        entity_id
        for entity_id in ids
        if entity_id in POPULAR_BUSINESSES or rng.random() > 0.05
    ]
    profile_ids += [*rng.sample(profile_ids, 20), None, "newcomer", "opening"]
    rows = [
        (entity_id, rng.randint(1, 60), rng.randint(2, 10) / 2)
        for entity_id in profile_ids
    ]
    invalid_stats = [(None, 3.0), (5, None), (5, math.nan), (5, math.inf)]
    return rows + [
        (entity_id, *rng.choice(invalid_stats)) for entity_id in rng.sample(ids, 20)
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        timedelta(hours=5),
        week,
        week + microsecond,
        2 * week,
        None,
    ]
    ratings = _generate_holdout_ratings(rng, 900)
    ratings += [(user, "copy0", 3.0) for user in USERS[50:56]]
    ratings += [(user, "inn", 3.0) for user in USERS]
    events = []
    for event_id, rating in enumerate(ratings):
        received_at = BASE_TIMESTAMP + timedelta(hours=12 * rng.randint(1, 30))
        delay = rng.choice(delays)
        events.append(
            (
                event_id,
                *rating,
                None if delay is None else received_at - delay,
                received_at,
            )
        )
    events += rng.sample(events, 200)
    rng.shuffle(events)
    return events


def _generate_csv_lines(rng: random.Random, n_fields: int) -> list[str]:
    rows = (row[:n_fields] for row in _generate_holdout_ratings(rng, 150))
    lines = [
        ",".join("" if field is None else str(field) for field in row) for row in rows
    ]
    return [
        *lines,
        "",
        "u1",
        "u1;hub;4",
        '"u1",hub,4',
        "u3,hub, 4.5 ,more",
        "u4,hub,4 stars",
    ]


def _generate_json_lines(
    rng: random.Random, ids: list[str], id_key: str, stars_key: str
) -> list[str]:
    keys = (id_key, "review_count", stars_key)
    rows = [
        row for row in _profiles(rng, ids) if row[2] is None or math.isfinite(row[2])
    ]
    lines = [
        json.dumps({"old": {id_key: "other"}, **dict(zip(keys, row))}) for row in rows
    ]
    return [*lines, "", lines[0][:-5], f"[{lines[1]}]", lines[2].upper(), lines[3] * 2]


def _split_into_files(rng: random.Random, header: str, lines: list[str]) -> list[tuple]:
    """Shuffle the lines and split them into three files, uppercasing the second file's header."""
    rng.shuffle(lines)
    files = {
        "a": [header, *lines[0::3], header],
        "b": [header.upper(), *lines[1::3], header],
        "c": [header, *lines[2::3]],
    }
    file_lines = ((name, line) for name, content in files.items() for line in content)
    return [(3 * index, *row) for index, row in enumerate(file_lines)]
