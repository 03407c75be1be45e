"""Lake settings shared across jobs. Every date here is only the default for a job argument."""

from datetime import date, datetime, timezone

SERVICES = ("video", "audience", "distro_a", "distro_b", "links", "ads")
ZONES = ("landing", "raw", "staging", "curated")

# Jobs compute ages from an `as_of` argument rather than the system clock, so reruns are deterministic.
# This is its default: the time at which the lake's tables were captured.
CAPTURED_AT = datetime(2025, 7, 1, tzinfo=timezone.utc)

# When each incremental load ran before the capture. A load's output depends on the loads that preceded it,
# so an empty lake is backfilled by first running the load for each of these `cutoffs`.
VIDEO_STAGING_LOAD_CUTOFFS = (
    datetime(2025, 5, 1, tzinfo=timezone.utc),
    datetime(2025, 6, 1, tzinfo=timezone.utc),
)
AUDIENCE_LOAD_CUTOFFS = (datetime(2025, 6, 1, tzinfo=timezone.utc),)
ADVERTISING_LOAD_CUTOFFS = (datetime(2025, 6, 15, tzinfo=timezone.utc),)
STATEMENT_LOAD_CUTOFFS = (date(2025, 1, 1),)
STATEMENT_FILE_LOAD_CUTOFFS = (datetime(2025, 6, 25, tzinfo=timezone.utc),)
SALES_ROLLUP_LOAD_CUTOFFS = (date(2025, 5, 1), date(2025, 6, 1))

# Train/test split boundaries: where each model's training data ends and its test data begins.
FORECAST_TEST_START = date(2025, 1, 1)
VIDEO_MODEL_TEST_START = datetime(2025, 4, 1, tzinfo=timezone.utc)
# The quarterly reviews of the video model before the capture.
VIDEO_MODEL_REVIEW_DATES = (
    datetime(2025, 1, 1, tzinfo=timezone.utc),
    datetime(2025, 4, 1, tzinfo=timezone.utc),
)
