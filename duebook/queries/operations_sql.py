"""The run log and ledger queries in DuckDB SQL."""

_DURATION = "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duracion_s"

RUN_LOG_REPORT = f"""SELECT run_id, empresa, fecha_carga, status, rows_loaded, {_DURATION},
    left(error_msg, 2000) AS error_msg
FROM job_run"""

LATEST_RUNS = f"""SELECT run_id, row_number() OVER (ORDER BY run_id DESC)::INT AS puesto,
    empresa, status, rows_loaded, {_DURATION}, error_msg
FROM job_run QUALIFY puesto <= 10"""

PROCESSED_FILE_LOG = """SELECT id, row_number() OVER (ORDER BY procesado_at, id) AS orden,
    empresa, nombre_archivo, fecha_carga, filas, procesado_at,
    fecha_carga IS NOT NULL AND
        lead(id) OVER (PARTITION BY empresa, fecha_carga ORDER BY procesado_at, id) IS NULL vigente,
    lag(id) OVER (PARTITION BY empresa, hash_archivo ORDER BY procesado_at, id) IS NOT NULL repetido
FROM archivo_procesado"""

MISSING_LOAD_ALERT = """WITH
loads AS (FROM job_run WHERE empresa IS NOT NULL AND fecha_carga IS NOT NULL),
expected AS (
    SELECT empresa, unnest(generate_series(
        min(fecha_carga), (SELECT max(fecha_carga) FROM loads), INTERVAL 1 DAY))::DATE fecha_carga
    FROM loads GROUP BY empresa)
SELECT empresa, fecha_carga, count(run_id) AS intentos, max(run_id) AS ultimo_run_id,
    last(status ORDER BY run_id) AS ultimo_status, last(error_msg ORDER BY run_id) AS ultimo_error
FROM expected LEFT JOIN loads USING (empresa, fecha_carga)
GROUP BY empresa, fecha_carga HAVING count(*) FILTER (status = 'success') = 0"""
