"""Parse the city, region and country from a free-text location such as 'Austin, TX'."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

from ebbwatch.functions.text import WHITE_SPACE

# The 50 US states.
US_STATES = [
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
]

_SEPARATORS = "," + WHITE_SPACE


def get_location_part(location: Column, position: int) -> Column:
    """Return the trimmed comma-separated part at zero-based ``position``, skipping blanks, or null if missing."""
    separator = f"[{_SEPARATORS}]*+"
    pattern = (
        rf"\A{separator}" + f"[^,]++{separator}" * position + f"([^,]*[^{_SEPARATORS}])"
    )
    return nullif(regexp_extract(location, pattern, 1), lit(""))


def is_us_region(part: Column) -> Column:
    """Check whether ``part`` is any two uppercase letters or a full US state name (case-insensitive)."""
    return part.rlike(r"\A[A-Z]{2}\z") | part.rlike(
        rf"(?i)\A(?:{'|'.join(US_STATES)})\z"
    )
