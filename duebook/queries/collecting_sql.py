"""DuckDB reference SQL for the debt collection queries."""

from duebook.queries.shared_sql import CLASS, LATEST_SNAPSHOT_CTES

COLLECTION_WORKLIST = f"""WITH {LATEST_SNAPSHOT_CTES},
people AS (
    SELECT * EXCLUDE (cedula) FROM (SELECT *, trim(cedula, ' ') AS digits FROM dim_cliente)
    WHERE NOT regexp_full_match(digits, '(?i)null|0*')
        AND NOT (regexp_full_match(digits, '[0-9]{{6,}}') AND trim(digits, digits[1]) = ''))
SELECT fecha_carga, empresa, numero_contrato, cedula, p.cliente_key IS NOT NULL AS identificado,
    p.nombre_cliente, p.apellido_cliente,
    [phone FOR phone IN [p.telefono_1, p.telefono_2, p.telefono_final, p.telefono_ref]
        IF regexp_matches(phone, '[1-9]')][1] AS telefono,
    clasificacion, dias_impago, if(clasificacion = 'MORA', valor_en_mora, valor_cuota) AS importe,
    row_number() OVER (PARTITION BY empresa
        ORDER BY clasificacion, importe DESC NULLS LAST, numero_contrato) AS prioridad
FROM current_rows LEFT JOIN dim_cliente USING (cliente_key) LEFT JOIN people p USING (cliente_key)
WHERE (clasificacion = 'MORA' OR clasificacion = 'PREVENTIVA' AND dias_impago >= -3)
    AND importe > 0"""

DEVICE_LOCK_MISMATCHES = f"""WITH latest AS (
    SELECT *, {CLASS} AS clasificacion FROM staging_reporte
    QUALIFY fecha_carga = max(fecha_carga) OVER (PARTITION BY empresa)
        AND numero_contrato IS NOT NULL AND regexp_matches(imei, '[1-9]')),
actions AS (
    SELECT imei, CASE
        WHEN bool_or(estado_dispositivo = 'LIBERADO' AND monto_por_cobrar <> 0) THEN 'revisar'
        WHEN bool_or(estado_dispositivo = 'ACTIVO')
            AND bool_or(clasificacion = 'MORA' AND dias_impago > 3) THEN 'bloquear'
        WHEN bool_or(estado_dispositivo = 'BLOQUEADO') AND bool_or(clasificacion = 'PREVENTIVA')
            AND bool_and(clasificacion <> 'MORA') THEN 'desbloquear'
        WHEN bool_or(estado_dispositivo IN ('ACTIVO', 'BLOQUEADO'))
            AND count(*) = count(*) FILTER (monto_por_cobrar = 0) THEN 'liberar' END AS accion
    FROM latest GROUP BY imei),
contracts AS (
    SELECT imei, empresa, numero_contrato, max(monto_por_cobrar) AS balance,
        max(valor_en_mora) AS overdue, max(dias_impago) AS dias_impago
    FROM latest GROUP BY ALL)
SELECT imei, accion, dias_impago, empresa, numero_contrato, count(*) OVER phone AS contratos,
    coalesce(sum(balance) OVER phone, 0) AS total_por_cobrar,
    coalesce(sum(overdue) OVER phone, 0) AS total_mora
FROM actions JOIN contracts USING (imei) WHERE accion IS NOT NULL
WINDOW phone AS (PARTITION BY imei)
QUALIFY row_number() OVER (PARTITION BY imei
    ORDER BY dias_impago DESC NULLS LAST, empresa DESC, numero_contrato DESC) = 1"""

SHARED_DEVICES = f"""WITH {LATEST_SNAPSHOT_CTES}
SELECT imei, count(*) AS contratos, count(DISTINCT cliente_key) AS clientes,
    sum(monto_por_cobrar) AS total_por_cobrar, count(nullif(valor_en_mora, 0)) AS en_mora,
    coalesce(sum(valor_en_mora), 0) AS total_mora
FROM current_rows WHERE monto_por_cobrar <> 0 AND regexp_matches(imei, '[1-9]')
GROUP BY imei HAVING contratos > 1"""
