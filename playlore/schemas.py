"""Explicit schemas for tables shared between jobs. Readers never use schema inference."""

# Partition columns of the history and catalogue tables.
CALENDAR = "year int, month int, day int"

# One reported play; start_song is in epoch seconds.
LISTENS = "username string, artist string, title string, start_song bigint"

# The history table. loaded_on is the run date of the load that added a row, or null if imported.
HISTORY = f"{LISTENS}, date date, loaded_on date, {CALENDAR}"

# One page of a user's history, as returned by the music service.
PAGES = (
    "fetch_id bigint, username string, page_no int, total_pages int, fetched_at timestamp_ntz, "
    "failure string, entries array<struct<"
    "artist: string, title: string, played_at: timestamp_ntz, now_playing: boolean>>"
)

# The music service's response for one spelling of a song.
TRACK_INFO = (
    "artist string, title string, canonical_artist string, canonical_title string, "
    "tags array<string>, duration bigint"
)

# Columns in every catalogue snapshot; duration is in seconds, 0 if unknown, -1 if not found.
TRACKS = (
    "artist string, title string, genre string, duration bigint, snapshot_date date"
)

# The catalogue table also records the requested spelling and the source of the lookup result.
CATALOG = (
    f"{TRACKS}, asked_artist string, asked_title string, source string, {CALENDAR}"
)

# One directed edge of the friend graph: src lists dst as a friend.
FRIENDS = "src string, dst string"

# A single row holding the date of the last completed load, formatted as day-month-year.
STATE = "last_ingestion string"
