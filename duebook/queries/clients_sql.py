"""DuckDB reference SQL for the client and household queries."""

from duebook.queries.shared_sql import LATEST_SNAPSHOT_CTES

ADVANCE_PAYERS = f"""WITH {LATEST_SNAPSHOT_CTES}
SELECT empresa, cedula, nombre_cliente, apellido_cliente, count(*) AS contratos,
    count(*) FILTER (dias_impago < 0) AS adelantados, max(-dias_impago) AS dias_adelanto,
    coalesce(sum(monto_por_cobrar) FILTER (dias_impago < 0), 0) AS total_por_cobrar
FROM current_rows JOIN dim_cliente USING (cliente_key) GROUP BY ALL HAVING adelantados > 0"""

CLIENT_EXPOSURE = f"""WITH {LATEST_SNAPSHOT_CTES}
SELECT cedula, count(DISTINCT empresa) AS empresas, count(*) AS contratos,
    count(*) FILTER (clasificacion = 'MORA') AS en_mora,
    coalesce(sum(monto_por_cobrar), 0) AS total_por_cobrar,
    coalesce(sum(valor_en_mora), 0) AS total_mora, max(dias_impago) AS max_dias_impago,
    arg_max(clasificacion, list_position(['EXCLUIDO', 'PREVENTIVA', 'MORA'], clasificacion))
        AS peor_clasificacion
FROM current_rows JOIN dim_cliente USING (cliente_key) GROUP BY cedula"""

LINKED_CLIENT_GROUPS = """WITH RECURSIVE
phones AS (
    SELECT cedula, regexp_replace(
        unnest([telefono_1, telefono_2, telefono_final, telefono_ref]), '[^0-9]', '', 'g') AS phone
    FROM dim_cliente),
links AS (
    SELECT DISTINCT a.cedula, b.cedula AS other FROM phones a JOIN phones b USING (phone)
    WHERE trim(phone, '0') <> ''),
reachable AS (
    SELECT cedula, cedula AS origin FROM dim_cliente
    UNION SELECT other, origin FROM reachable JOIN links USING (cedula)),
households AS (SELECT cedula, min(origin) AS grupo_cedula FROM reachable GROUP BY cedula),
overdue AS (
    SELECT cliente_key, sum(valor_en_mora) AS amount
    FROM (FROM fact_snapshot QUALIFY fecha_carga = max(fecha_carga) OVER (PARTITION BY empresa_key))
    GROUP BY cliente_key)
SELECT cedula, grupo_cedula, count(*) OVER (PARTITION BY grupo_cedula) AS miembros,
    coalesce(sum(amount) OVER (PARTITION BY grupo_cedula), 0) AS mora_grupo
FROM dim_cliente JOIN households USING (cedula) LEFT JOIN overdue USING (cliente_key)"""
