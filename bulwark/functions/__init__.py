"""Column helpers and small DataFrame idioms shared by all jobs."""

from bulwark.functions.columns import (
    day_age, iso_date, iso_seconds, parse_utc, rag, surrogate_key, json_is_true,
    nullif_blank,
)
from bulwark.functions.frames import (
    latest_per_day, dedupe, join_bounded,
)
