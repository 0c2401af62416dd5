"""Star-schema builders for the three feeds; pure DataFrame -> DataFrame."""

from feedlake.marts.arrivals import arrivals_mart
from feedlake.marts.bikes import bike_mart
from feedlake.marts.status import status_mart

MART_BUILDERS = {"bikepoint": bike_mart, "arrivals": arrivals_mart, "tubestatus": status_mart}

# Tables of each mart in load order: dimensions before the fact.
MART_TABLES = {
    "bikepoint": ["dim_station", "dim_time", "fact_bike"],
    "arrivals": ["dim_vehicle", "dim_line", "dim_station", "dim_time", "fact_arrival"],
    "tubestatus": ["dim_line", "dim_time", "fact_status"],
}

__all__ = ["MART_BUILDERS", "MART_TABLES", "arrivals_mart", "bike_mart", "status_mart"]
