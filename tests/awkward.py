"""Small test tables covering edge cases that tend to break queries.

All names and malformed text are synthetic. The rows come from a seeded random generator,
so they are the same in every run.
"""

import random
from datetime import date, datetime, timedelta

from playlore.functions.days import SECONDS_PER_DAY, midnight_epoch_seconds
from playlore.sources.dataset import START_USER

HEAVY_USER = "shared desk"
USERS = [START_USER, HEAVY_USER, "", "Zoë", "zoë", "a/b=c", "\U0001f3a7", "￮"]
USERS += [f"user{i}" for i in range(14)]

ARTISTS = [
    "Abel",
    "ABEL",
    " Abel",
    "Brö",
    "BRÖ",
    "Brö",
    "",
    "artist",
    "C|D",
    "\U0001f3b8",
]
ARTISTS += ["￮", "Дом", "Eda", "Fin", "Gus", "Hal", "Ivo", "Jo"]
TITLES = [
    "Tide",
    "TIDE",
    "Tide ",
    "Tied",
    "Tides of May",
    "Tides of Mya",
    "a",
    "",
    " ",
    "title",
    "null",
    "#1",
    "a|b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\n",
    "﻿mark",
    "\U0001f30a\U0001f30a",
    "\U0001f30a￮",
    "long " * 1_000,
]
GENRES = [
    "rock",
    "Rock",
    "no-genre",
    "r&b/soul",
    "a=b:c",
    "100%",
    "%41",
    "it's",
    "007",
    "",
    " x ",
]
DURATIONS = [200, 200, 210, 45, 3, 4_000, 2 * SECONDS_PER_DAY, 0]
SNAPSHOT_DATES = [
    date(2023, 11, 1),
    date(2024, 1, 24),
    date(2024, 1, 31),
    date(2024, 2, 1),
]
# Boundary dates: the start of a period, week, snapshot or load window.
EDGE_DAYS = [
    date(1970, 1, 1),
    date(2023, 10, 1),
    date(2023, 12, 9),
    date(2023, 12, 10),
    date(2023, 12, 20),
    *(date(2024, 1, day) for day in (1, 3, 17, 20, 21, 24, 29, 30, 31)),
    *(date(2024, 2, day) for day in (1, 3, 6, 7)),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)
    songs = {
        (rng.choice(ARTISTS), title): rng.choice(DURATIONS) for title in TITLES * 2
    }
    songs |= {(artist, title): 200 for artist in ARTISTS[:4] for title in TITLES[:6]}
    listens = _generate_listens(rng, songs)
    return {
        "listens": listens,
        "history_pages": _generate_pages(rng, listens + _generate_listens(rng, songs)),
        "track_info": _generate_track_info(rng, songs),
        "tracks": _generate_tracks(rng, songs),
        "friends": _friends(rng),
        "ingestion_state": [
            ("31-1-2024",),
            ("9-1-2024",),
            ("31-2-2024",),
            ("soon",),
            ("",),
        ],
    }


def _generate_listens(rng: random.Random, songs: dict) -> list[tuple]:
    rows = [("error", "error", "error", -1)] * 30
    for user in USERS * 7 + [HEAVY_USER] * 70:
        start = midnight_epoch_seconds(rng.choice(EDGE_DAYS)) + rng.choice(
            [-600, -30, -1, 0, 1_800, 40_000]
        )
        for artist, title in rng.choices(list(songs), k=rng.randint(1, 14)):
            duration = min(songs[artist, title], 4_000)
            rows += [(user, artist, title, start)] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.1:
                names = rng.choice(
                    [(artist.upper(), title), (None, title), (artist, None)]
                )
                rows.append((user, *names, start))
            end_offsets = [duration + gap for gap in (-11, -10, 0, 0, 1, 10, 11)]
            start += rng.choice([*end_offsets, 0, 1, 1_800, 1_801, 3_600])
    burst_start = midnight_epoch_seconds(date(2024, 1, 30)) - 40
    rows += [("user1", "Abel", "Tide", burst_start + 5 * i) for i in range(20)]
    hit_starts = range(
        midnight_epoch_seconds(date(2023, 12, 20)),
        midnight_epoch_seconds(date(2024, 1, 31)),
        SECONDS_PER_DAY // 4,
    )
    rows += [(rng.choice(USERS), "Abel", "Tied", start) for start in hit_starts]
    rng.shuffle(rows)
    return rows


def _generate_pages(rng: random.Random, listens: list[tuple]) -> list[tuple]:
    rows = []
    for fetch_id, user in enumerate(USERS * 3):
        user_listens = [row for row in listens if row[0] == user]
        total_pages = rng.choice([1, 1, 2, 3, 4, 0, None])
        page_numbers = [
            page for page in range(1, (total_pages or 1) + 1) if rng.random() < 0.9
        ]
        for attempt, page_no in enumerate(
            page_numbers + rng.choice([[], [], [1], [2], [0], [9]])
        ):
            fetched_at = datetime(2024, 2, 7, 6, fetch_id % 2, attempt)
            entries = [
                _generate_entry(rng, *row[1:])
                for row in rng.choices(user_listens, k=rng.randint(0, 25))
            ]
            if rng.random() < 0.06:
                response = (
                    None,
                    fetched_at,
                    rng.choice(["down", ""]),
                    rng.choice([None, entries]),
                )
            else:
                response = (
                    total_pages,
                    fetched_at,
                    None,
                    rng.choice([entries] * 9 + [None]),
                )
            rows += [(fetch_id, user, page_no, *response)] * rng.choice([1, 1, 2])
    # A failed page invalidates its whole fetch, even if no crawl reaches that page's user.
    response_time = datetime(2024, 2, 7, 5)
    play = ("Abel", "Tide", datetime(2024, 2, 2, 12), False)
    rows.append((900, START_USER, 1, 1, response_time, None, [play]))
    return [*rows, (900, "outsider", 2, None, response_time, "down", None)]


def _generate_entry(
    rng: random.Random, artist: str | None, title: str | None, start: int
) -> tuple | None:
    played_at = datetime(1970, 1, 1) + timedelta(
        seconds=start + rng.choice([0, 0, 0.999])
    )
    incomplete = [None, (artist, title, None, True), (artist, title, None, None)]
    if rng.random() < 0.1:
        return rng.choice(
            [*incomplete, (artist, title, played_at, True), (None, None, None, True)]
        )
    return artist, title, played_at, rng.choice([False, None])


def _generate_track_info(rng: random.Random, songs: dict) -> list[tuple]:
    rows = []
    for (artist, title), duration in songs.items():
        names = rng.choice([artist, artist.title(), None]), rng.choice(
            [title, title.strip(), None]
        )
        tags = rng.choices([*GENRES, None], k=rng.choice([0, 1, 3, 3]))
        metadata = rng.choice([tags] * 5 + [None]), rng.choice([duration] * 5 + [None])
        rows += [(artist, title, *names, *metadata)] * rng.choice([0, 1, 1, 1, 2])
    return rows


def _generate_tracks(rng: random.Random, songs: dict) -> list[tuple]:
    rows = []
    for (artist, title), duration in songs.items():
        base_row = (artist, title, rng.choice(GENRES), duration)
        variants = [
            (artist.upper(), title, rng.choice(GENRES), duration),
            (artist, title, rng.choice(GENRES), rng.choice([*DURATIONS, -2])),
            (title, artist, "no-genre", -1),
            (None, artist, "no-genre", -1),
            (artist, None, "rock", duration),
        ]
        for snapshot_date in SNAPSHOT_DATES:
            sampled_rows = rng.choices(
                [base_row] * 8 + variants, k=rng.choice([0, 1, 1, 2, 3])
            )
            rows += [(*row, snapshot_date) for row in sampled_rows]
    return rows


def _friends(rng: random.Random) -> list[tuple]:
    rows = [(user, rng.choice([*USERS, None])) for user in USERS * 4]
    rows += [(HEAVY_USER, f"fan{i}") for i in range(230)]
    rows += [(f"fan{i}", HEAVY_USER) for i in range(0, 230, 9)]
    rows += [(START_USER, HEAVY_USER), ("fan7", "chain0")]
    rows += [(f"chain{i}", f"chain{i + 1}") for i in range(4)]
    return rows + [
        ("alone", "alone"),
        ("nobody", None),
        ("isle1", "isle2"),
        ("isle3", "isle2"),
    ]
