"""Column names and schemas shared across the library."""

LOCATION = "loc_name"
REGISTRATION_TIME = "patient_registration_time"

# Known extract columns. Headers are matched case-insensitively.
EXTRACT_COLUMNS = (
    "encounter_id",
    "patient_id",
    REGISTRATION_TIME,
    LOCATION,
    "patient_class",
    "desk_note",
)
REQUIRED_COLUMNS = (REGISTRATION_TIME, LOCATION)

# A raw extract row: all string columns, tagged with its source file.
RAW_COLUMNS = ("source_file", "admit_type", *EXTRACT_COLUMNS)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)

CELL_KEYS = ("hospital", "date", "hour")
CELL_SCHEMA = "hospital string, date date, hour int"
