"""Parse the operating system, browser and device type from a user agent string."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

Rules = Mapping[str, Sequence[str]]

# Map each label to the substrings that identify it. Earlier labels take precedence.
OS_RULES: Rules = {
    "Windows": ["Windows NT"],
    "macOS": ["Mac OS X", "Macintosh"],
    "iOS": ["iPhone", "iPad", "iOS"],
    "Android": ["Android"],
    "Linux": ["Linux"],
}
BROWSER_RULES: Rules = {
    "Chrome": ["Chrome/"],
    "Chrome (iOS)": ["CriOS/"],
    "Safari": ["Safari/"],
    "Firefox": ["Firefox/"],
    "Edge": ["Edg/"],
}
DEVICE_RULES: Rules = {
    "Mobile": ["iphone", "android", "mobile"],
    "Tablet": ["ipad", "tablet"],
}


def classify_by_substring(
    text: Column, rules: Rules, default: str | None = None
) -> Column:
    """Return the first label with a case-insensitive substring match, or ``default``. Null or empty text gives null."""
    lowercased = lower(text)
    label = when(lowercased.isNull() | (lowercased == ""), None)
    for name, substrings in rules.items():
        label = label.when(
            reduce(
                or_,
                (lowercased.contains(substring.lower()) for substring in substrings),
            ),
            name,
        )
    return label.otherwise(default)


def parse_os(user_agent: Column, rules: Rules = OS_RULES) -> Column:
    """Return the operating system, or null if it is unknown."""
    return classify_by_substring(user_agent, rules)


def parse_browser(user_agent: Column, rules: Rules = BROWSER_RULES) -> Column:
    """Return the browser, or null if it is unknown."""
    return classify_by_substring(user_agent, rules)


def parse_device_type(user_agent: Column, rules: Rules = DEVICE_RULES) -> Column:
    """Return the device type, defaulting to 'Desktop', or null if the user agent is null or empty."""
    return classify_by_substring(user_agent, rules, default="Desktop")
