"""Reference SQL (DuckDB dialect) for the hot-spot task runner over the stored tables:
task 0 writes one line per hit zone, task 1 one line per top cell (at most 50)."""

from tessera.plans.hotspots_sql import CELLS, PARSED_TRIPS
from tessera.plans.zones_sql import INSIDE, PARSED_ZONES, POINTS

HOTSPOT_ENTRY_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS}, {PARSED_ZONES}, {POINTS},
hit AS (SELECT DISTINCT rectangle FROM zok JOIN pts ON {INSIDE})
SELECT 0 AS task_index, 'hotzoneanalysis' AS task_name,
       CAST((SELECT COUNT(*) FROM hit) AS BIGINT) AS rows_written
UNION ALL
SELECT 1, 'hotcellanalysis', CAST(least(50, (SELECT COUNT(*) FROM cells)) AS BIGINT)
"""
