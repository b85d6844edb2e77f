"""DuckDB SQL fragments shared across queries.

The SQL favours simplicity over scalability and shares no code with the Spark jobs, so it serves as
an independent reference implementation for validating them.
"""

CLASS = """CASE WHEN monto_por_cobrar IS NULL OR monto_por_cobrar = 0 THEN 'EXCLUIDO'
    WHEN valor_en_mora <> 0 THEN 'MORA' ELSE 'PREVENTIVA' END"""

DAY_STATE = """CASE sign(dias_impago)
    WHEN -1 THEN 'ADELANTADO' WHEN 0 THEN 'AL_DIA' WHEN 1 THEN 'EN_MORA' ELSE 'SIN_DATO' END"""

LABELS = f"{CLASS} AS clasificacion, {DAY_STATE} AS estado_dias"

AGING_BAND = """CASE WHEN dias_impago > 90 THEN 'mas_90' WHEN dias_impago > 60 THEN '61_90'
    WHEN dias_impago > 30 THEN '31_60' WHEN dias_impago > 0 THEN '1_30'
    WHEN dias_impago <= 0 THEN 'al_dia' ELSE 'sin_dato' END"""

SALE_DATE = r"""CASE WHEN trim(fecha_venta, ' ') NOT LIKE '0000%' AND regexp_full_match(
        trim(fecha_venta, ' '), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3])(:[0-5]\d){2})?')
    THEN try_strptime(left(trim(fecha_venta, ' '), 10), '%Y-%m-%d')::DATE END"""

BAD_SALE_DATE = (
    f"(coalesce(trim(fecha_venta, ' '), '') <> '' AND ({SALE_DATE}) IS NULL)"
)

NUMBERS = """costo, entrada, monto_total, monto_por_cobrar, valor_en_mora, valor_cuota,
    numero_cuota, dias_impago"""

CONTACTS = "telefono_1, telefono_2, telefono_final, telefono_ref, direccion_cliente, correo_cliente"

CLIENT_DETAILS = f"nombre_cliente, apellido_cliente, {CONTACTS}"

TEAM = """vendedor, oficial_credito_solicitud, oficial_credito_archivos, oficial_credito_contrato,
    oficial_credito_llamada"""

TEAM_HASH = f"md5(array_to_string([ifnull(person, '') FOR person IN [{TEAM}]], '|'))"

DETAIL_COLUMNS = f"""fecha_carga, empresa, numero_contrato, cedula, nombre_cliente,
    apellido_cliente, marca, modelo, imei, monto_por_cobrar, valor_en_mora, dias_impago,
    monto_total, valor_cuota, numero_cuota, plazo, clasificacion, estado_dias, fecha_venta, grupo,
    estado_dispositivo, contrato_refinanciado, distribuidor, {TEAM}"""

SUMMARY_MEASURES = """count(*) AS contratos, sum(monto_por_cobrar) AS total_por_cobrar,
    sum(valor_en_mora) AS total_mora"""

ARREARS_MEASURES = """count(*) FILTER (clasificacion = 'MORA') AS en_mora,
    coalesce(sum(valor_en_mora) FILTER (clasificacion = 'MORA'), 0) AS total_mora"""

SNAPSHOTS_CTE = f"""snapshots AS (
    SELECT *, {LABELS} FROM fact_snapshot JOIN dim_empresa USING (empresa_key))"""

LATEST_SNAPSHOT_CTES = f"""{SNAPSHOTS_CTE},
current_rows AS (
    FROM snapshots QUALIFY fecha_carga = max(fecha_carga) OVER (PARTITION BY empresa_key))"""

ACCEPTED_ROWS_CTES = f"""staged_slices AS (
    SELECT empresa, fecha_carga,
        count(numero_contrato) = count(DISTINCT numero_contrato)
            AND NOT bool_or(numero_contrato IS NOT NULL AND {BAD_SALE_DATE}) AS is_accepted
    FROM staging_reporte GROUP BY ALL),
accepted AS (
    SELECT *, {LABELS}, dense_rank() OVER (ORDER BY fecha_carga, empresa) AS orden
    FROM staging_reporte JOIN staged_slices USING (empresa, fecha_carga) WHERE is_accepted)"""

# Dimension state after upserting `incoming` into `old_clients`, `old_devices`, `old_contracts` and
# `old_teams`, with slices applied in `orden` order.
MERGED_DIMENSION_CTES = f"""clients AS (
    SELECT DISTINCT ON (cedula) cedula, {CLIENT_DETAILS}
    FROM (FROM incoming UNION ALL BY NAME SELECT *, 0 AS orden FROM old_clients)
    WHERE cedula IS NOT NULL ORDER BY cedula, orden DESC, numero_contrato, {CLIENT_DETAILS}),
devices AS (
    SELECT DISTINCT ON (imei) imei, marca, modelo
    FROM (FROM incoming UNION ALL BY NAME SELECT *, 0 AS orden FROM old_devices)
    WHERE imei IS NOT NULL ORDER BY imei, orden DESC, numero_contrato, marca, modelo),
contract_versions AS (
    SELECT DISTINCT ON (numero_contrato, orden)
        numero_contrato, orden, fecha_venta, grupo, estado_dispositivo, contrato_refinanciado
    FROM (SELECT * REPLACE ({SALE_DATE} AS fecha_venta) FROM incoming
          UNION ALL BY NAME SELECT *, 0 AS orden FROM old_contracts)
    WHERE numero_contrato IS NOT NULL
    ORDER BY numero_contrato, orden, fecha_venta, grupo, estado_dispositivo, contrato_refinanciado),
contracts AS (
    SELECT numero_contrato,
        first(fecha_venta ORDER BY orden) AS fecha_venta,
        last(grupo ORDER BY orden) AS grupo,
        last(estado_dispositivo ORDER BY orden) AS estado_dispositivo,
        first(contrato_refinanciado ORDER BY orden) AS contrato_refinanciado
    FROM contract_versions GROUP BY numero_contrato),
teams AS (
    SELECT DISTINCT ON (oficial_credito_hash) oficial_credito_hash, {TEAM}
    FROM (SELECT *, {TEAM_HASH} AS oficial_credito_hash FROM incoming
          UNION ALL BY NAME SELECT *, 0 AS orden FROM old_teams)
    ORDER BY oficial_credito_hash, orden, {TEAM})"""

STORED_DIMENSION_CTES = """old_clients AS (FROM dim_cliente), old_devices AS (FROM dim_dispositivo),
old_contracts AS (FROM dim_contrato), old_teams AS (FROM dim_oficiales_credito)"""

EMPTY_DIMENSION_CTES = STORED_DIMENSION_CTES.replace(")", " WHERE false)")
