"""Domain constants for the city and its trip data, shared across jobs."""

# Zone ids of the three airports.
AIRPORT_ZONES = (1, 132, 138)

# Provider brand name by license number.
PROVIDER_NAMES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

# Inclusive hour range of each named period of the day; all other hours are night.
DAY_PERIODS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
NIGHT = "Night"

# Inclusive hour ranges of the morning and evening peaks.
PEAK_HOURS = ((7, 9), (16, 19))

# Placeholders for a missing name in the zone list, and the value that replaces them.
MISSING_VALUE_STRINGS = ("", "N/A", "NA", "NULL")
UNKNOWN = "Unknown"

# A longer request-to-pickup time indicates an advance booking or a clock error rather than a wait.
MAX_WAIT_SECONDS = 2 * 60 * 60

# Upper bound for a valid distance, duration or amount.
MAX_VALUE = 9_999_999

# An average speed at or above this threshold indicates a faulty meter.
UNREALISTIC_MPH = 100
