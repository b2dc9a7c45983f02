"""Sources and sinks: landed sales lines, the landing listing, rate responses, and
the bronze / silver / gold layers of the session catalog."""

from comptoir.sources.catalog import (
    Layers,
    create_layers,
    read_table,
    sink_append,
    sink_overwrite,
    sink_partitioned,
    sink_query,
    table_row_count,
)
from comptoir.sources.landing import (
    SALES_COLUMNS,
    csv_listing,
    file_name_of,
    landed_sales_lines,
    read_landing_listing,
    read_sales_feed,
    scan_landed_csv,
)
from comptoir.sources.rates import parse_rate_payloads, read_rate_payloads

__all__ = [
    "Layers",
    "SALES_COLUMNS",
    "create_layers",
    "csv_listing",
    "file_name_of",
    "landed_sales_lines",
    "parse_rate_payloads",
    "read_landing_listing",
    "read_rate_payloads",
    "read_sales_feed",
    "read_table",
    "scan_landed_csv",
    "sink_append",
    "sink_overwrite",
    "sink_partitioned",
    "sink_query",
    "table_row_count",
]
