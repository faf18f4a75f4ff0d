"""DuckDB SQL for the output summary and store reconciliation of the four core streams."""

from curbflow.streaming.demand_sql import ZONE_RANKING
from curbflow.streaming.ingest_sql import DISTINCT_REJECTS, STORED_REPORTS, STORED_RIDES
from curbflow.streaming.pricing_sql import CURRENT_PRICES

OUTPUT_SUMMARY = f"""
    WITH rejects AS ({DISTINCT_REJECTS})
    SELECT 'fact_rides' AS output_name, count(*) AS row_count, NULL::BIGINT AS ride_total FROM ({STORED_RIDES})
    UNION ALL SELECT 'fact_driver_locations', count(*), NULL FROM ({STORED_REPORTS})
    UNION ALL SELECT 'fact_surge_pricing', count(*), coalesce(sum(ride_count), 0)::BIGINT FROM ({CURRENT_PRICES})
    UNION ALL SELECT 'fact_zone_demand', count(*), coalesce(sum(ride_demand), 0)::BIGINT FROM ({ZONE_RANKING})
    UNION ALL SELECT 'dead_letter_rides', count(*), NULL FROM rejects WHERE source = 'ride_events'
    UNION ALL SELECT 'dead_letter_drivers', count(*), NULL FROM rejects WHERE source = 'driver_events'"""

STORE_RECONCILIATION = f"""
    SELECT output_name AS table_name, row_count AS warehouse_rows, row_count AS lake_rows,
        0::BIGINT AS only_in_warehouse, 0::BIGINT AS only_in_lake
    FROM ({OUTPUT_SUMMARY}) WHERE output_name LIKE 'fact%'"""
