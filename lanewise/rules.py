"""Business constants shared by every job."""

from collections.abc import Mapping

SUPPLIER = 1
TRANSFER = 0

# The feed's delivery_type value for each channel.
DELIVERY_TYPES = {
    SUPPLIER: "От поставщиков",
    TRANSFER: "Со свободных остатков",
}

# The source system writes this GUID when the origin is unknown.
PLACEHOLDER_GUID = "00000000-0000-0000-0000-000000000000"

Bands = Mapping[int, tuple[float, float]]

# Lead-time percentiles published as "from N to M days", per channel.
PERCENTILE_BANDS: Bands = {
    SUPPLIER: (50, 90),
    TRANSFER: (30, 70),
}

# Published ranges are computed from deliveries received within this many days before the report date.
LOOKBACK_DAYS = 31

# Default consumer directories for each report.
RANGE_CONSUMERS = ("site", "erp")
CHART_CONSUMERS = ("charts",)
