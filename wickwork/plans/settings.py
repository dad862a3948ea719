"""Default parameters for the built-in queries. Override them per query with keyword arguments."""

from datetime import datetime

# Symbol with a dedicated dashboard sheet.
FEATURED_SYMBOL = "ZQVORA"
# Jobs take a logical run time instead of reading the clock, so a rerun acts as a retry.
RUN_TIME = datetime(2025, 3, 12, 6)
# Last commit consumed by the dashboard.
LAST_SEEN_COMMIT = "20250227000000000"
# Models are trained on data before this date.
TRAINING_CUTOFF = datetime(2025, 2, 24)
# Initial start time and stop time of the stream in the restart simulation.
FIRST_START_TIME = datetime(2025, 3, 3)
PLANNED_STOP_TIME = datetime(2025, 3, 6)
# Schema evolution: when the stream's sample message is updated, and the payload fields it adds.
SCHEMA_CHANGE_TIME = datetime(2025, 3, 4)
EXTRA_FIELDS = {"venue": "", "adjusted": False}
# Composite keys expected to be unique in the served table, starting with its primary key.
CANDIDATE_KEYS = (
    ("symbol", "record_id"),
    ("partition_path", "record_key"),
    ("symbol", "time"),
    ("symbol", "time", "event_time"),
)
