"""The contract history queries in DuckDB SQL."""

from duebook.queries.shared_sql import AGING_BAND, ARREARS_MEASURES, SNAPSHOTS_CTE

_TRANSITION_CTES = f"""{SNAPSHOTS_CTE},
steps AS (
    SELECT s.*, p.fecha_carga AS fecha_anterior, p.clasificacion AS origen,
        p.monto_por_cobrar AS earlier_balance, p.valor_en_mora AS earlier_overdue
    FROM snapshots s ASOF LEFT JOIN snapshots p ON s.empresa = p.empresa
        AND s.numero_contrato = p.numero_contrato AND s.fecha_carga > p.fecha_carga)"""

_MONTH_END_CTES = f"""{SNAPSHOTS_CTE},
closings AS (
    SELECT *, fecha_carga AS cierre FROM snapshots
    QUALIFY fecha_carga = max(fecha_carga) OVER (PARTITION BY empresa, last_day(fecha_carga)))"""

CONTRACT_DAILY_HISTORY = f"""WITH {_TRANSITION_CTES}
SELECT fecha_carga, empresa, numero_contrato, clasificacion, fecha_anterior,
    origen AS clasificacion_anterior,
    if(origen IS NULL, NULL, ifnull(monto_por_cobrar, 0) - ifnull(earlier_balance, 0))
        ::DECIMAL(38, 8) AS dif_por_cobrar,
    if(origen IS NULL, NULL, ifnull(valor_en_mora, 0) - ifnull(earlier_overdue, 0))
        ::DECIMAL(38, 8) AS dif_mora
FROM steps"""

CLASS_TRANSITIONS = f"""WITH {_TRANSITION_CTES}
SELECT empresa, fecha_carga, origen, clasificacion AS destino, count(*) AS contratos,
    coalesce(sum(monto_por_cobrar), 0) AS total_por_cobrar
FROM steps WHERE origen IS NOT NULL GROUP BY ALL"""

ARREARS_SPELLS = f"""WITH {_TRANSITION_CTES},
islands AS (
    SELECT *, count(*) FILTER (clasificacion <> 'MORA')
        OVER (PARTITION BY empresa, numero_contrato ORDER BY fecha_carga) AS island
    FROM snapshots),
spells AS (
    SELECT empresa, numero_contrato, min(fecha_carga) AS desde, max(fecha_carga) AS hasta,
        count(*) AS snapshots, max(valor_en_mora) AS mora_maxima
    FROM islands WHERE clasificacion = 'MORA' GROUP BY empresa, numero_contrato, island),
exits AS (
    SELECT empresa, numero_contrato, fecha_anterior AS hasta, clasificacion AS salida FROM steps)
SELECT empresa, numero_contrato, desde, hasta,
    row_number() OVER (PARTITION BY empresa, numero_contrato ORDER BY desde)::INT AS episodio,
    snapshots, mora_maxima, salida
FROM spells LEFT JOIN exits USING (empresa, numero_contrato, hasta)"""

CURE_CURVE = f"""WITH {SNAPSHOTS_CTE},
entries AS (SELECT empresa, numero_contrato, min(fecha_carga) AS desde FROM snapshots GROUP BY ALL),
begun AS (FROM ({ARREARS_SPELLS}) ANTI JOIN entries USING (empresa, numero_contrato, desde)),
endings AS (
    SELECT empresa, snapshots, count(*) FILTER (salida = 'PREVENTIVA') AS curados,
        count(*) FILTER (salida = 'EXCLUIDO') AS saldados
    FROM begun WHERE salida IS NOT NULL GROUP BY ALL),
risks AS (
    SELECT empresa, snapshots, curados + saldados + (
            SELECT count(*) FROM begun b WHERE b.empresa = e.empresa AND b.snapshots > e.snapshots)
        AS en_riesgo, curados, saldados
    FROM endings e)
SELECT *, 100 * product(1 - (curados + saldados) / en_riesgo)
    OVER (PARTITION BY empresa ORDER BY snapshots) AS pct_sigue_en_mora
FROM risks"""

CONTRACT_STATE_HISTORY = """WITH days AS (
    SELECT DISTINCT ON (empresa, numero_contrato, fecha_carga) * FROM staging_reporte
    WHERE numero_contrato IS NOT NULL ORDER BY grupo, estado_dispositivo),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY empresa, numero_contrato ORDER BY fecha_carga)
        - row_number() OVER (PARTITION BY empresa, numero_contrato, grupo, estado_dispositivo
            ORDER BY fecha_carga) AS island
    FROM days)
SELECT empresa, numero_contrato, (row_number() OVER versions)::INT AS version, grupo,
    estado_dispositivo, min(fecha_carga) AS desde, lead(min(fecha_carga)) OVER versions AS hasta
FROM islands GROUP BY empresa, numero_contrato, grupo, estado_dispositivo, island
WINDOW versions AS (PARTITION BY empresa, numero_contrato ORDER BY min(fecha_carga))"""

PORTFOLIO_MOVEMENT = f"""WITH {SNAPSHOTS_CTE},
balances AS (
    SELECT empresa, fecha_carga AS reported, numero_contrato, ifnull(monto_por_cobrar, 0) AS balance
    FROM snapshots),
pairs AS (
    SELECT empresa, reported AS fecha_carga,
        lag(reported) OVER (PARTITION BY empresa ORDER BY reported) AS fecha_anterior
    FROM (SELECT DISTINCT empresa, reported FROM balances) QUALIFY fecha_anterior IS NOT NULL),
matched AS (
    SELECT empresa, fecha_carga, fecha_anterior, numero_contrato,
        max(balance) FILTER (reported = fecha_anterior) AS earlier,
        max(balance) FILTER (reported = fecha_carga) AS later
    FROM pairs JOIN balances USING (empresa)
    WHERE reported IN (fecha_carga, fecha_anterior) GROUP BY ALL)
SELECT empresa, fecha_carga, fecha_anterior,
    count(*) FILTER (earlier IS NULL) AS altas, count(*) FILTER (later IS NULL) AS bajas,
    sum(earlier) AS saldo_inicial,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) AS monto_altas,
    coalesce(sum(earlier) FILTER (later IS NULL), 0) AS monto_bajas,
    coalesce(sum(later - earlier) FILTER (later > earlier), 0) AS aumentos,
    coalesce(sum(earlier - later) FILTER (later < earlier), 0) AS reducciones,
    sum(later) AS saldo_final
FROM matched GROUP BY ALL"""

MONTHLY_ROLL_RATES = f"""WITH {_MONTH_END_CTES},
banded AS (
    SELECT empresa, cierre, numero_contrato,
        if(clasificacion = 'EXCLUIDO', 'excluido', {AGING_BAND}) AS band,
        dense_rank() OVER (PARTITION BY empresa ORDER BY cierre) AS closing,
        cierre = max(cierre) OVER (PARTITION BY empresa) AS is_last
    FROM closings),
rolls AS (
    SELECT a.empresa, a.cierre, a.band AS origen, coalesce(b.band, 'ausente') AS destino,
        count(*) AS contratos
    FROM banded a LEFT JOIN banded b ON a.empresa = b.empresa
        AND a.numero_contrato = b.numero_contrato AND b.closing = a.closing + 1
    WHERE NOT a.is_last GROUP BY ALL)
SELECT *, 100 * contratos::DOUBLE / sum(contratos) OVER (PARTITION BY empresa, cierre, origen) pct
FROM rolls"""

SALE_COHORT_ARREARS = f"""WITH {_MONTH_END_CTES},
cohorts AS (
    SELECT empresa, cierre, date_trunc('month', fecha_venta)::DATE AS cohorte,
        date_diff('month', fecha_venta, cierre)::INT AS meses, count(*) AS contratos,
        count(*) FILTER (clasificacion <> 'EXCLUIDO') AS activos, {ARREARS_MEASURES}
    FROM closings JOIN dim_contrato USING (contrato_key) GROUP BY ALL)
SELECT *, 100 * en_mora::DOUBLE / nullif(activos, 0) AS pct_mora FROM cohorts"""

CLASS_FORECAST = f"""WITH RECURSIVE {_TRANSITION_CTES},
classes AS (
    SELECT empresa, max(fecha_carga) AS fecha_carga,
        unnest(['EXCLUIDO', 'PREVENTIVA', 'MORA']) AS clasificacion
    FROM snapshots GROUP BY empresa),
seen AS (
    SELECT empresa, origen AS clasificacion, steps.clasificacion AS destino,
        count(*) / sum(count(*)) OVER (PARTITION BY empresa, origen) AS rate
    FROM steps WHERE origen IS NOT NULL GROUP BY empresa, origen, steps.clasificacion),
rates AS (
    FROM seen
    UNION ALL SELECT empresa, clasificacion, clasificacion, if(count(rate) = 0, 1, 0)
    FROM classes LEFT JOIN seen USING (empresa, clasificacion) GROUP BY empresa, clasificacion),
projection AS (
    SELECT empresa, 0 AS paso, clasificacion, count(numero_contrato)::DOUBLE AS contratos
    FROM classes LEFT JOIN snapshots USING (empresa, fecha_carga, clasificacion) GROUP BY ALL
    UNION ALL
    SELECT empresa, paso + 1, destino, sum(contratos * rate)
    FROM projection JOIN rates USING (empresa, clasificacion) WHERE paso < 30 GROUP BY ALL)
SELECT * FROM projection"""

WEEK_OUTCOMES = f"""WITH {SNAPSHOTS_CTE}
SELECT empresa, numero_contrato, a.dias_impago, b.clasificacion = 'MORA' AS en_mora
FROM snapshots a JOIN snapshots b USING (empresa, numero_contrato)
WHERE b.fecha_carga = (SELECT max(fecha_carga) FROM snapshots)
    AND a.fecha_carga = b.fecha_carga - 7 AND a.clasificacion = 'PREVENTIVA'"""
