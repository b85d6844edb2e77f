"""The results of the load, rebuild and archive jobs in DuckDB SQL."""

from duebook.queries.inbox_sql import FILE_CTES
from duebook.queries.shared_sql import (
    ACCEPTED_ROWS_CTES,
    DETAIL_COLUMNS,
    EMPTY_DIMENSION_CTES,
    LABELS,
    MERGED_DIMENSION_CTES,
    NUMBERS,
    SALE_DATE,
    SNAPSHOTS_CTE,
    STORED_DIMENSION_CTES,
    SUMMARY_MEASURES,
    TEAM_HASH,
)

# Load outcomes and loaded rows for all delivered files. Requires a `ledger` relation.
_OUTCOME_CTES = f"""{FILE_CTES},
outcomes AS (
    SELECT *, CASE
        WHEN (empresa, nombre_archivo, hash_archivo)
            IN (SELECT (empresa, nombre_archivo, hash_archivo) FROM ledger) THEN 'omitido'
        WHEN EXISTS (FROM findings e WHERE e.orden < v.orden AND e.fallo IS NULL
            AND e.empresa = v.empresa AND e.nombre_archivo = v.nombre_archivo
            AND e.hash_archivo = v.hash_archivo) THEN 'omitido'
        WHEN fallo IS NULL THEN 'success' ELSE 'failed' END AS resultado
    FROM findings v),
file_rows AS (
    SELECT *, {LABELS}
    FROM (SELECT * EXCLUDE ({NUMBERS}) FROM unified) JOIN numbers USING (registro_id)
    JOIN (SELECT archivo_id, fecha_carga, orden, resultado FROM outcomes) USING (archivo_id)),
loaded_slices AS (
    SELECT empresa, fecha_carga, count(*) AS cargas, arg_max(archivo_id, orden) AS archivo_id
    FROM outcomes WHERE resultado = 'success' GROUP BY empresa, fecha_carga),
loaded AS (
    FROM file_rows SEMI JOIN loaded_slices USING (archivo_id) WHERE numero_contrato IS NOT NULL)"""

LOAD_CTES = f"""ledger AS (FROM archivo_procesado), {_OUTCOME_CTES}, {SNAPSHOTS_CTE},
new_fact AS (
    FROM snapshots ANTI JOIN loaded_slices USING (empresa, fecha_carga)
    UNION ALL BY NAME FROM loaded)"""

_LOAD_WITHOUT_LEDGER_CTES = (
    f"ledger AS (FROM archivo_procesado WHERE false), {_OUTCOME_CTES}"
)

# The staging table after the files in the `readable` relation overwrite their slices.
_NEW_STAGING_CTES = """last_readable AS (
    SELECT empresa, fecha_carga, arg_max(archivo_id, orden) AS archivo_id FROM readable
    WHERE fallo IS NULL OR fallo IN ('sale_date', 'duplicate') GROUP BY empresa, fecha_carga),
new_staging AS (
    FROM staging_reporte ANTI JOIN last_readable USING (empresa, fecha_carga)
    UNION ALL BY NAME
    SELECT * EXCLUDE (
        registro_id, archivo_id, invalidos, orden, resultado, clasificacion, estado_dias)
    FROM file_rows SEMI JOIN last_readable USING (archivo_id))"""

_LOADED_DETAIL_SQL = f"""{MERGED_DIMENSION_CTES}
SELECT {DETAIL_COLUMNS}
FROM (SELECT fecha_carga, empresa, numero_contrato, cedula, imei, distribuidor, {NUMBERS}, plazo,
        clasificacion, estado_dias, {TEAM_HASH} AS oficial_credito_hash FROM loaded)
JOIN contracts USING (numero_contrato) JOIN teams USING (oficial_credito_hash)
LEFT JOIN clients USING (cedula) LEFT JOIN devices USING (imei)"""

DAILY_LOAD = f"""WITH {LOAD_CTES}
SELECT archivo_id, empresa, nombre_archivo, fecha_carga, resultado,
    if(resultado = 'success', registros, NULL) AS filas
FROM outcomes"""

DAILY_LOAD_TO_SUMMARY = f"""WITH {LOAD_CTES}
SELECT fecha_carga, empresa, clasificacion, {SUMMARY_MEASURES} FROM new_fact GROUP BY ALL"""

DAILY_LOAD_TO_DETAIL = f"""WITH {LOAD_CTES}, {STORED_DIMENSION_CTES},
incoming AS (FROM file_rows WHERE resultado = 'success'), {_LOADED_DETAIL_SQL}"""

DAILY_LOAD_RESTART = f"""WITH {LOAD_CTES},
readable AS (FROM outcomes WHERE resultado <> 'omitido'), {_NEW_STAGING_CTES}
SELECT empresa, fecha_carga, count(*) FILTER (place = 'staging') AS filas_staging,
    count(*) FILTER (place = 'fact') AS filas_fact, count(*) FILTER (place = 'ledger') AS archivos
FROM (SELECT empresa, fecha_carga, 'staging' AS place FROM new_staging
      UNION ALL SELECT empresa, fecha_carga, 'fact' FROM new_fact
      UNION ALL SELECT empresa, fecha_carga, 'ledger' FROM ledger
      UNION ALL SELECT empresa, fecha_carga, 'ledger' FROM outcomes WHERE resultado = 'success')
WHERE fecha_carga IS NOT NULL GROUP BY ALL"""

DAILY_LOAD_RERUN = f"""WITH {LOAD_CTES}
SELECT archivo_id, resultado AS primera,
    if(bool_and(resultado = 'failed') OVER (PARTITION BY empresa, nombre_archivo, hash_archivo),
        'failed', 'omitido') AS segunda,
    (SELECT count(*) FROM new_fact f WHERE f.empresa = o.empresa AND f.fecha_carga = o.fecha_carga)
        AS filas_fact
FROM outcomes o"""

ADDED_RUNS = f"""WITH {LOAD_CTES}
SELECT archivo_id, orden + (SELECT greatest(max(run_id), 0) FROM job_run) AS run_id,
    'etl' AS job_name, empresa, fecha_carga, resultado AS status,
    if(resultado = 'success', registros, NULL) AS rows_read, rows_read AS rows_loaded, bytes_file
FROM outcomes WHERE resultado <> 'omitido'"""

INGEST_TO_STAGING = f"""WITH {_LOAD_WITHOUT_LEDGER_CTES}, readable AS (FROM outcomes), {_NEW_STAGING_CTES}
SELECT * FROM new_staging"""

RELOAD_FROM_FILES = f"""WITH {_LOAD_WITHOUT_LEDGER_CTES}
SELECT empresa, fecha_carga, cargas, archivo_id, count(numero_contrato) AS contratos,
    count(DISTINCT cedula) AS clientes, coalesce(sum(monto_por_cobrar), 0) AS total_por_cobrar,
    coalesce(sum(valor_en_mora), 0) AS total_mora
FROM loaded_slices LEFT JOIN loaded USING (empresa, fecha_carga, archivo_id) GROUP BY ALL"""

CORE_LOAD = f"""WITH {ACCEPTED_ROWS_CTES}
SELECT fecha_carga, empresa, numero_contrato, cedula, imei, distribuidor,
    {TEAM_HASH} AS oficial_credito_hash, {NUMBERS}, plazo, clasificacion, estado_dias
FROM accepted WHERE numero_contrato IS NOT NULL"""

CORE_REBUILD = f"""WITH {ACCEPTED_ROWS_CTES}, {EMPTY_DIMENSION_CTES},
incoming AS (FROM accepted), loaded AS (FROM accepted), {_LOADED_DETAIL_SQL}"""

FACT_SLICE_REPLACE = f"""WITH {ACCEPTED_ROWS_CTES}, {SNAPSHOTS_CTE},
a AS (SELECT empresa, fecha_carga, count(*) AS n, sum(monto_por_cobrar) AS balance
      FROM snapshots GROUP BY ALL),
b AS (SELECT empresa, fecha_carga, count(*) AS n, sum(monto_por_cobrar) AS balance
      FROM accepted WHERE numero_contrato IS NOT NULL GROUP BY ALL)
SELECT empresa, fecha_carga,
    CASE WHEN is_accepted IS NULL THEN 'kept' WHEN NOT is_accepted THEN 'rejected'
        WHEN a.n > 0 THEN 'replaced' ELSE 'added' END AS accion,
    coalesce(a.n, 0) AS filas_antes, coalesce(if(is_accepted, b.n, a.n), 0) AS filas_despues,
    coalesce(a.balance, 0) AS por_cobrar_antes,
    coalesce(if(is_accepted, b.balance, a.balance), 0) AS por_cobrar_despues
FROM a FULL JOIN staged_slices USING (empresa, fecha_carga) LEFT JOIN b USING (empresa, fecha_carga)
"""

ARCHIVE_OLD_MONTHS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS tabla, mes, if(mes = max(mes) OVER (), 'live', 'archive') AS destino,
        count(*) AS filas, count(DISTINCT fecha_carga) AS dias,
        coalesce(sum(monto_por_cobrar), 0) AS total_por_cobrar
    FROM (SELECT *, date_trunc('month', fecha_carga)::DATE AS mes FROM {table}) GROUP BY mes"""
    for table in ("staging_reporte", "fact_snapshot")
)

FAULTS_OF_FAILED_FILES = f"""WITH {LOAD_CTES}
SELECT DISTINCT ON (archivo_id) archivo_id, o.empresa, o.nombre_archivo, fallo, posicion,
    CASE fallo WHEN 'date' THEN 'nombre_archivo' WHEN 'header' THEN 'encabezado'
        ELSE f.columna END AS columna,
    CASE fallo WHEN 'date' THEN o.nombre_archivo WHEN 'header' THEN a.encabezado
        ELSE f.valor END AS valor
FROM outcomes o JOIN inbox_archivo a USING (archivo_id) LEFT JOIN faults f USING (archivo_id, fallo)
WHERE resultado = 'failed' ORDER BY posicion, f.columna"""

PUBLISHED_TABLES_REFRESH = f"""WITH {LOAD_CTES},
days AS (SELECT archivo_id, dense_rank() OVER (ORDER BY fecha_recibido)::INT AS since FROM reports),
refreshes AS (SELECT 0 AS refresco UNION SELECT since FROM days),
so_far AS (
    SELECT refresco, archivo_id, empresa, fecha_carga, orden
    FROM outcomes JOIN days USING (archivo_id) JOIN refreshes ON since <= refresco
    WHERE resultado = 'success'),
last_files AS (
    SELECT refresco, empresa, fecha_carga, arg_max(archivo_id, orden) AS archivo_id
    FROM so_far GROUP BY ALL),
states AS (
    SELECT DISTINCT ON (refresco, numero_contrato) refresco, numero_contrato AS member,
        true AS reported, estado_dispositivo AS state
    FROM file_rows JOIN so_far USING (archivo_id, orden)
    ORDER BY orden DESC, {SALE_DATE}, grupo, estado_dispositivo),
shown AS (
    SELECT refresco, fecha_carga, empresa, clasificacion, monto_por_cobrar, valor_en_mora,
        c.numero_contrato AS member, c.estado_dispositivo AS stored_state
    FROM (FROM snapshots, refreshes) ANTI JOIN last_files USING (refresco, empresa, fecha_carga)
    LEFT JOIN dim_contrato c USING (contrato_key)
    UNION ALL
    SELECT refresco, fecha_carga, empresa, clasificacion, monto_por_cobrar, valor_en_mora,
        numero_contrato, NULL
    FROM file_rows JOIN last_files USING (archivo_id, empresa, fecha_carga)
    WHERE numero_contrato IS NOT NULL)
SELECT refresco, fecha_carga, empresa, clasificacion, {SUMMARY_MEASURES},
    count(member) AS filas_detalle,
    count(*) FILTER (if(reported, state, stored_state) = 'BLOQUEADO') AS bloqueados
FROM shown LEFT JOIN states USING (refresco, member) GROUP BY ALL"""
