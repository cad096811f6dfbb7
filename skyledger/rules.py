"""The warehouse's business rules as constants, shared by the batch, backfill and streaming jobs."""

from dataclasses import dataclass

# Hourly measures requested from the weather service, using its field names.
MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation_probability",
    "precipitation",
    "rain",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "weather_code",
    "visibility",
    "uv_index",
    "cloud_cover",
)

# Cities tracked when no location list is configured: name, latitude, longitude.
DEFAULT_LOCATIONS = (
    ("Singapore", 1.3667, 103.8),
    ("London", 51.51, -0.13),
    ("Tokyo", 35.68, 139.69),
    ("New York", 40.71, -74.01),
    ("Sydney", -33.87, 151.21),
)

# All cities use Singapore time for day boundaries. Tables are partitioned by these days.
UTC_OFFSET_HOURS = 8


@dataclass(frozen=True)
class Scale:
    """Category bands for one measure. A value gets the first label whose upper bound exceeds it, otherwise ``top``."""

    measure: str
    bands: tuple[tuple[float, str], ...]
    top: str
    exactly_zero: str | None = None

    @property
    def labels(self) -> list[str]:
        """All labels of the scale, in alphabetical order."""
        return sorted(
            filter(
                None, [self.exactly_zero, *(label for _, label in self.bands), self.top]
            )
        )


# Category thresholds in degrees Celsius, millimetres per hour and kilometres per hour.
SCALES = {
    "heat": Scale(
        "temperature_2m",
        ((10, "Cold"), (18, "Cool"), (25, "Warm"), (32, "Hot")),
        top="Extreme",
    ),
    "rain": Scale(
        "precipitation",
        ((1, "Light"), (5, "Moderate")),
        top="Heavy",
        exactly_zero="None",
    ),
    "wind": Scale(
        "wind_speed_10m", ((10, "Calm"), (30, "Breezy"), (60, "Windy")), top="Storm"
    ),
}

# WMO weather codes that count as extreme: heavy snow and ice, snow showers, thunderstorms.
EXTREME_CODES = (75, 76, 77, 85, 86, 95, 96, 97, 98, 99)

# Degrees by which the apparent temperature must exceed the measured one to set ``feels_hotter``.
FEELS_HOTTER_MARGIN = 2

# Data quality expectations for each batch.
ROWS_PER_LOCATION = 24
REQUIRED_COLUMNS = (
    "city",
    "date",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "weather_code",
)
PLAUSIBLE_TEMPERATURE = (-50, 60)

# A batch covers one UTC day: 16 hours of one local day and 8 of the next. A threshold of 16 rows per
# location publishes the first day and defers the second until the next batch completes it.
PUBLISH_ROWS_PER_LOCATION = 16

# The service's archive lags by this many days; more recent days come from its forecast endpoint.
ARCHIVE_DELAY_DAYS = 5
