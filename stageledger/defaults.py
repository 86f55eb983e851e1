"""Default job parameters, which can be overridden through each job's arguments."""

from datetime import datetime, timezone

from stageledger import __version__

# Stored with every published result so it can be traced to the code that produced it.
CODE_REF = f"stageledger {__version__}"

# The manually maintained deny list covers accounts created up to this timestamp.
CONSENT_CUTOFF = datetime(2023, 5, 9, 18, 3, 39, 567000, tzinfo=timezone.utc)

# Assessments that have no scoring step and would otherwise always be reported as missing.
UNSCORED_ASSESSMENTS = ("fnamea",)

# The first ledger version comparable with later ones, and the start of the trend's recent time window.
FIRST_COMPARABLE_VERSION = 7
TREND_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)

# Missingness diagnosis: start time, significance level, and the row count that a category must exceed.
DIAGNOSIS_START = datetime(2023, 3, 1, tzinfo=timezone.utc)
P_VALUE_THRESHOLD = 0.001
RARE_CATEGORY_ROWS = 10

# Ledger columns that describe the conditions under which a record was collected.
CONDITIONS = (
    "was_completed",
    "assessment_id",
    "study_id",
    "app_version",
    "assessment_revision",
    "client_time_zone",
    "declined",
    "device_name",
    "languages",
    "os_name",
    "os_version",
    "schedule_guid",
    "session_guid",
    "session_instance_guid",
    "session_instance_start_day",
    "session_start_event_id",
)

# Operating systems that the app is released for.
RELEASED_OS_NAMES = ("Android", "iPhone OS")
