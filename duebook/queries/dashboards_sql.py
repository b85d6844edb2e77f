"""DuckDB reference SQL for the published tables and dashboard metrics."""

from duebook.queries.shared_sql import (
    AGING_BAND,
    ARREARS_MEASURES,
    LATEST_SNAPSHOT_CTES,
    DETAIL_COLUMNS,
    LABELS,
    SNAPSHOTS_CTE,
    SUMMARY_MEASURES,
    TEAM,
)

_DETAIL_CTES = f"""{SNAPSHOTS_CTE},
detail AS (
    SELECT {DETAIL_COLUMNS}
    FROM snapshots
    JOIN (SELECT * EXCLUDE numero_contrato FROM dim_contrato) USING (contrato_key)
    LEFT JOIN (SELECT * EXCLUDE imei FROM dim_dispositivo) USING (dispositivo_key)
    LEFT JOIN dim_cliente USING (cliente_key)
    LEFT JOIN dim_distribuidor USING (distribuidor_key)
    LEFT JOIN dim_oficiales_credito USING (oficial_credito_key))"""

DETAIL_VIEW = f"WITH {_DETAIL_CTES} SELECT * FROM detail"

DETAIL_PREVIEW = (
    f"{DETAIL_VIEW} ORDER BY fecha_carga DESC, empresa, numero_contrato LIMIT 100"
)

DETAIL_FOR_DAY = f"""WITH {_DETAIL_CTES}
SELECT fecha_carga, empresa, numero_contrato,
    row_number() OVER (ORDER BY numero_contrato, empresa) AS orden,
    monto_por_cobrar, valor_en_mora, dias_impago, clasificacion, estado_dias, distribuidor
FROM detail WHERE fecha_carga = (SELECT max(fecha_carga) FROM fact_snapshot)"""

_MASKED_COLUMNS = ", ".join(
    f"if(length({col}) > 3, lpad(right({col}, 3), length({col})::INT, '*'), repeat('*', length({col}))) {col}"
    for col in ("cedula", "telefono_1", "telefono_2", "telefono_final", "telefono_ref")
)

MASKED_DETAIL_VIEW = f"""WITH {SNAPSHOTS_CTE}
SELECT fecha_carga, empresa, numero_contrato, {_MASKED_COLUMNS},
    regexp_replace(direccion_cliente, '(?s).+', '***') AS direccion_cliente,
    if(correo_cliente = '', '', '***' || regexp_extract(correo_cliente, '@[^@]*$')) correo_cliente,
    monto_por_cobrar, valor_en_mora, clasificacion
FROM snapshots LEFT JOIN dim_cliente USING (cliente_key)"""

CLASS_SUMMARY_VIEW = f"""WITH {SNAPSHOTS_CTE}
SELECT fecha_carga, empresa, clasificacion, {SUMMARY_MEASURES} FROM snapshots GROUP BY ALL"""

CONTRACT_LOOKUP = f"""WITH chosen AS (
    SELECT empresa, numero_contrato FROM staging_reporte WHERE numero_contrato IS NOT NULL
    ORDER BY valor_en_mora DESC NULLS LAST, empresa, numero_contrato LIMIT 1)
SELECT fecha_carga, empresa, numero_contrato, cedula, monto_por_cobrar, valor_en_mora, dias_impago,
    {LABELS}
FROM staging_reporte JOIN chosen USING (empresa, numero_contrato)"""

DAY_STATE_COUNTS = f"""WITH {SNAPSHOTS_CTE}
SELECT empresa, estado_dias, count(*) AS contratos FROM snapshots GROUP BY ALL"""

CLASS_DISTRIBUTION = f"""WITH {SNAPSHOTS_CTE}
SELECT empresa, fecha_carga, count(*) AS contratos,
    count(*) FILTER (clasificacion = 'EXCLUIDO') AS excluido,
    count(*) FILTER (clasificacion = 'PREVENTIVA') AS preventiva,
    count(*) FILTER (clasificacion = 'MORA') AS mora,
    count(*) FILTER (estado_dias = 'ADELANTADO') AS adelantados
FROM snapshots GROUP BY ALL"""

ARREARS_RATE = f"""WITH {SNAPSHOTS_CTE},
totals AS (
    SELECT empresa, fecha_carga,
        count(*) FILTER (clasificacion <> 'EXCLUIDO') AS activos,
        count(*) FILTER (clasificacion = 'MORA') AS en_mora,
        coalesce(sum(monto_por_cobrar) FILTER (clasificacion <> 'EXCLUIDO'), 0) AS total_por_cobrar,
        coalesce(sum(monto_por_cobrar) FILTER (clasificacion = 'MORA'), 0) AS saldo_en_mora,
        coalesce(sum(valor_en_mora) FILTER (clasificacion = 'MORA'), 0) AS total_mora
    FROM snapshots GROUP BY ALL)
SELECT *, 100 * en_mora::DOUBLE / nullif(activos, 0) AS pct_mora,
    100 * total_mora::DOUBLE / nullif(total_por_cobrar, 0)::DOUBLE AS pct_vencido
FROM totals"""

ARREARS_AGING = f"""WITH {SNAPSHOTS_CTE},
bands AS (
    SELECT empresa, fecha_carga, {AGING_BAND} AS tramo, {SUMMARY_MEASURES}
    FROM snapshots WHERE clasificacion = 'MORA' GROUP BY ALL)
SELECT *,
    100 * contratos::DOUBLE / sum(contratos) OVER (PARTITION BY empresa, fecha_carga) pct_contratos
FROM bands"""

ARREARS_EVOLUTION = f"""WITH {SNAPSHOTS_CTE},
daily AS (SELECT empresa, fecha_carga, {ARREARS_MEASURES} FROM snapshots GROUP BY ALL)
SELECT d.*, p.fecha_carga AS fecha_anterior, d.en_mora - p.en_mora AS dif_contratos,
    d.total_mora - p.total_mora AS dif_mora
FROM daily d ASOF LEFT JOIN daily p ON d.empresa = p.empresa AND d.fecha_carga > p.fecha_carga"""

PORTFOLIO_TOTALS = f"""WITH {SNAPSHOTS_CTE},
levelled AS (
    SELECT *, unnest(['empresa_clase', 'empresa', 'clase', 'total']) AS nivel FROM snapshots)
SELECT fecha_carga, nivel, CASE WHEN nivel LIKE 'empresa%' THEN empresa END AS empresa,
    CASE WHEN nivel LIKE '%clase' THEN clasificacion END AS clasificacion,
    count(*) AS contratos, count(DISTINCT cliente_key) AS clientes,
    coalesce(sum(monto_por_cobrar), 0) AS total_por_cobrar,
    coalesce(sum(valor_en_mora), 0) AS total_mora
FROM levelled GROUP BY 1, 2, 3, 4"""

DISTRIBUTOR_RANKING = f"""WITH {_DETAIL_CTES}
SELECT distribuidor, count(*) AS contratos, rank() OVER (ORDER BY count(*) DESC) AS puesto
FROM detail GROUP BY distribuidor HAVING distribuidor IS NOT NULL"""

OFFICER_RANKING = f"""WITH {_DETAIL_CTES}
SELECT vendedor, oficial_credito_solicitud, oficial_credito_contrato, count(*) AS contratos,
    rank() OVER (ORDER BY count(*) DESC) AS puesto
FROM detail GROUP BY 1, 2, 3"""

TOP_DISTRIBUTORS = f"""WITH {LATEST_SNAPSHOT_CTES},
totals AS (
    SELECT empresa, distribuidor, count(*) AS contratos, {ARREARS_MEASURES}
    FROM current_rows JOIN dim_distribuidor USING (distribuidor_key) GROUP BY ALL)
SELECT empresa, distribuidor,
    row_number() OVER (PARTITION BY empresa ORDER BY total_mora DESC, distribuidor)::INT AS puesto,
    contratos, en_mora, total_mora
FROM totals WHERE en_mora > 0 QUALIFY puesto <= 10"""

TOP_OFFICERS = f"""WITH {LATEST_SNAPSHOT_CTES},
people AS (UNPIVOT dim_oficiales_credito ON {TEAM} INTO NAME rol VALUE persona),
totals AS (
    SELECT rol, persona, count(*) AS contratos, {ARREARS_MEASURES}
    FROM current_rows JOIN people USING (oficial_credito_key) GROUP BY ALL)
SELECT rol, persona,
    row_number() OVER (PARTITION BY rol ORDER BY total_mora DESC, persona)::INT AS puesto,
    contratos, en_mora, total_mora
FROM totals WHERE en_mora > 0 QUALIFY puesto <= 10"""

EXACT_DISTINCT_CLIENTS = f"""WITH {SNAPSHOTS_CTE}
SELECT empresa, date_trunc('month', fecha_carga)::DATE AS mes, count(*) AS filas,
    count(DISTINCT cliente_key) AS clientes,
    count(DISTINCT cliente_key) FILTER (clasificacion = 'MORA') AS clientes_mora,
    count(DISTINCT imei) AS dispositivos
FROM snapshots GROUP BY ALL"""

SORTED_ARREARS_VALUES = f"""WITH {SNAPSHOTS_CTE}
SELECT empresa, fecha_carga, medida, list(amount ORDER BY amount) AS amounts
FROM (UNPIVOT snapshots ON dias_impago, valor_en_mora INTO NAME medida VALUE amount)
WHERE clasificacion = 'MORA' GROUP BY ALL"""
