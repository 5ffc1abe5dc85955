"""Schemas for events and per-user features."""

from collections.abc import Mapping

EVENT_TYPES = {
    "user_id": "string",
    "session_id": "bigint",
    "ts_ms": "bigint",
    "page": "string",
    "level": "string",
    "gender": "string",
    "song": "string",
    "length": "double",
}
EVENT_COLUMNS = tuple(EVENT_TYPES)

# Features present for every user, regardless of which pages appear in the log.
PROFILE_TYPES = {
    "gender_code": "int",
    "max_level": "int",
    "avg_length": "double",
    "max_length": "double",
    "min_length": "double",
    "songs_count": "bigint",
    "session_count": "bigint",
}
PROFILE_FEATURES = tuple(PROFILE_TYPES)

# Maps each page to its count column, in feature order.
Vocabulary = Mapping[str, str]

# The page vocabulary used by the history table and the published models.
STANDARD_PAGES: Vocabulary = {
    "About": "page_about",
    "Add Friend": "page_add_friend",
    "Add to Playlist": "page_add_to_playlist",
    "Downgrade": "page_downgrade",
    "Error": "page_error",
    "Help": "page_help",
    "Home": "page_home",
    "Logout": "page_logout",
    "NextSong": "page_next_song",
    "Roll Advert": "page_roll_advert",
    "Save Settings": "page_save_settings",
    "Settings": "page_settings",
    "Submit Downgrade": "page_submit_downgrade",
    "Submit Upgrade": "page_submit_upgrade",
    "Thumbs Down": "page_thumbs_down",
    "Thumbs Up": "page_thumbs_up",
    "Upgrade": "page_upgrade",
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())
