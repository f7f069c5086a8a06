"""The data model: user and business entities, join keys and input schemas."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Side:
    """One side of a rating (user or business) and its column names."""

    kind: str
    id: str
    profile_stars: str

    @property
    def idx(self) -> str:
        """The name of the integer index column that encodes the id."""
        return f"{self.kind}_idx"

    @property
    def profile_fields(self) -> str:
        """The DDL schema of the fields read from this side's profile records."""
        return f"{self.id} string, review_count bigint, {self.profile_stars} double"

    @property
    def other(self) -> "Side":
        """The opposite side of the rating."""
        return BUSINESS if self == USER else USER


USER = Side("user", "user_id", "average_stars")
BUSINESS = Side("business", "business_id", "stars")
SIDES = (USER, BUSINESS)

PAIR_KEYS = ["user_id", "business_id"]
BUSINESS_PAIR_KEYS = ["business_id1", "business_id2"]

# Default rating for cold-start users and businesses.
NEUTRAL_STARS = 2.5

# line_no is a row's position in its source: unique and monotonically increasing.
RATINGS_SCHEMA = "line_no bigint, user_id string, business_id string, stars double"
REQUESTS_SCHEMA = "line_no bigint, user_id string, business_id string"
LINES_SCHEMA = "line_no bigint, file_name string, line string"
FEED_SCHEMA = (
    "event_id bigint, user_id string, business_id string, stars double, "
    "rated_at timestamp_ntz, received_at timestamp_ntz"
)
