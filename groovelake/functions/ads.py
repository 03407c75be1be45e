"""Column expressions for parsing the ads provider's campaign names and action arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column
from groovelake.functions.numbers import zero_if_null, parse_truncated
from groovelake.functions.text import translate, trim_to_null

PURCHASE_ACTION = "offsite_conversion.fb_pixel_purchase"
POST_ENGAGEMENT_ACTION = "post_engagement"

# Maps the provider's action types to standard event names.
STANDARD_EVENTS = {
    "offsite_conversion.fb_pixel_view_content": "ViewContent",
    "offsite_conversion.fb_pixel_add_to_cart": "AddToCart",
    "offsite_conversion.fb_pixel_purchase": "Purchase",
    "offsite_conversion.fb_pixel_initiate_checkout": "InitiateCheckout",
    "offsite_conversion.fb_pixel_add_payment_info": "AddPaymentInfo",
    "offsite_conversion.fb_pixel_lead": "Lead",
    "offsite_conversion.fb_pixel_complete_registration": "CompleteRegistration",
    "link_click": "LinkClick",
    "post_engagement": "PostEngagement",
    "onsite_conversion.messaging_conversation_started_7d": "MessagingStarted",
}

# Campaigns are named "ARTIST - TRACK - targeting". These targeting labels can also appear in the track position.
NAME_SEPARATOR = " - "
CAMPAIGN_TARGETING_LABELS = (
    "streaming",
    "broad",
    "techno",
    "hard trance",
    "broad spotify",
)


def campaign_name_prefix(name: ColumnOrName) -> Column:
    """Extract the first segment of a campaign name, or null if the name has no separator."""
    return F.when(
        column(name).contains(NAME_SEPARATOR),
        trim_to_null(F.substring_index(name, NAME_SEPARATOR, 1)),
    )


def campaign_artist(name: ColumnOrName) -> Column:
    """Extract the artist from a campaign name. A prefix starting with "THE " is treated as a title and yields null."""
    prefix = campaign_name_prefix(name)
    return F.when(~prefix.rlike(r"(?i)\ATHE "), prefix)


def campaign_track(name: ColumnOrName) -> Column:
    """Extract the track from a campaign name's second segment, or null if that segment is a targeting label."""
    track = trim_to_null(F.get(F.split(name, NAME_SEPARATOR), 1))
    return F.when(~F.lower(track).isin(*CAMPAIGN_TARGETING_LABELS), track)


def is_active() -> Column:
    """Check whether an ad is both enabled (`status`) and delivering (`effective_status`)."""
    return F.col("status").eqNullSafe("ACTIVE") & F.col("effective_status").eqNullSafe(
        "ACTIVE"
    )


def sum_action_values(action_type: str | None = None) -> Column:
    """Sum a row's action values, truncated to integers, for `action_type` (default: all non-null types)."""

    def add_action_value(acc: Column, action: Column) -> Column:
        matches_type = (
            action.action_type.isNotNull()
            if action_type is None
            else action.action_type == action_type
        )
        return acc + zero_if_null(F.when(matches_type, parse_truncated(action.value)))

    return zero_if_null(
        F.aggregate("actions", F.lit(0).cast("bigint"), add_action_value)
    )


def standard_event_name(action_type: ColumnOrName) -> Column:
    """Map an action type to its standard event name, leaving unmapped types unchanged."""
    return F.coalesce(translate(action_type, STANDARD_EVENTS), action_type)


def events() -> Column:
    """Convert a row's actions with a non-null type to an array of (`event_type`, `event_count`), keeping duplicates."""
    valid_actions = F.filter("actions", lambda action: action.action_type.isNotNull())
    return F.transform(
        valid_actions,
        lambda action: F.struct(
            standard_event_name(action.action_type).alias("event_type"),
            zero_if_null(parse_truncated(action.value)).alias("event_count"),
        ),
    )


def events_to_json(event_list: ColumnOrName) -> Column:
    """Sum an `events` array by event type and serialize the totals as a JSON object with sorted keys."""
    event_list = column(event_list)

    def sum_event_counts(event_type: Column) -> Column:
        matching_events = F.filter(
            event_list, lambda event: event.event_type == event_type
        )
        return F.aggregate(
            matching_events.event_count,
            F.lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        )

    event_types = F.sort_array(F.array_distinct(event_list.event_type))
    return F.coalesce(
        F.to_json(
            F.map_from_arrays(event_types, F.transform(event_types, sum_event_counts))
        ),
        F.lit("{}"),
    )
