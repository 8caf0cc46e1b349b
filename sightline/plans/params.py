"""Default study parameters of the sighting reports.

All reports take these as arguments; the defaults describe the study the
library was first built for.
"""

import datetime as dt

# First month of the study: sightings before it are dropped in preparation.
STUDY_START = dt.date(2017, 1, 1)
# End (exclusive) of the complete years used by the descriptive reports.
COMPLETE_END = dt.date(2023, 1, 1)
# Year of the single-year maps and means.
FOCUS_YEAR = 2022
# First projected month of the seasonal forecast; history ends before it.
FORECAST_START = dt.date(2023, 8, 1)
FORECAST_HORIZON = 12
# The focus taxon of the single-species reports.
FOCUS_TAXON = 12727
# Year projected by the annual trend, and the end points of chart lines.
ANNUAL_TARGET_YEAR = 2023
ANNUAL_LINE_END = 2024
MONTHLY_LINE_YEARS = (2016, 2025)
# Taxa of the world migration maps (cranes and finches).
WORLD_TAXA = (41, 10069)
WORLD_FOCUS_TAXON = 41
