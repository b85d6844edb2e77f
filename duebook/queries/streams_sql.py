"""DuckDB SQL for the expected final output of the streaming jobs."""

from duebook.queries.loads_sql import LOAD_CTES
from duebook.queries.shared_sql import (
    CLASS,
    CLIENT_DETAILS,
    SNAPSHOTS_CTE,
    SUMMARY_MEASURES,
)

STREAM_INBOX_LOAD = f"""WITH {LOAD_CTES}
SELECT fecha_carga, empresa, clasificacion, archivo_id, {SUMMARY_MEASURES}
FROM loaded GROUP BY ALL"""

STREAM_CLASS_SUMMARY = f"""SELECT fecha_carga, empresa, {CLASS} AS clasificacion,
    {SUMMARY_MEASURES}, count(*) FILTER (dias_impago < 0) AS adelantados
FROM staging_reporte WHERE numero_contrato IS NOT NULL GROUP BY ALL"""

STREAMED_CLIENTS = f"""SELECT DISTINCT ON (cedula) cedula, {CLIENT_DETAILS}, fecha_carga, empresa
FROM (FROM staging_reporte UNION ALL BY NAME FROM dim_cliente) WHERE cedula IS NOT NULL
ORDER BY cedula, fecha_carga DESC NULLS LAST, empresa DESC, numero_contrato, {CLIENT_DETAILS}"""

STREAM_CONTRACT_STATE = f"""WITH {SNAPSHOTS_CTE}
SELECT empresa, numero_contrato, fecha_carga AS ultima_fecha, monto_por_cobrar, valor_en_mora,
    clasificacion, estado_dias, count(*) OVER contract AS snapshots,
    count(*) FILTER (clasificacion = 'MORA') OVER contract AS snapshots_mora,
    min(fecha_carga) FILTER (clasificacion = 'MORA') OVER contract AS primera_mora,
    max(fecha_carga) FILTER (clasificacion = 'MORA') OVER contract AS ultima_mora
FROM snapshots WINDOW contract AS (PARTITION BY empresa, numero_contrato)
QUALIFY fecha_carga = max(fecha_carga) OVER contract"""
