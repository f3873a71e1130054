"""Shared fragments of the equivalent SQL kept beside each job (standard SQL, DuckDB dialect)."""

# The log columns other than the delivering file; rows equal on these are replays.
EVENT_COLUMNS = ("artist, auth, firstName, gender, itemInSession, lastName, length, level, "
                 "location, method, page, registration, sessionId, song, status, ts, "
                 "userAgent, userId")

PLAYS_CTE = f"plays AS (SELECT DISTINCT {EVENT_COLUMNS} FROM listen_events WHERE page = 'NextSong')"
