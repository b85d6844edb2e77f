"""DuckDB SQL for the data quality checks and reconciliations."""

from duebook.model import DIMENSIONS, NUMBER_COLUMNS, REPORT_COLUMNS
from duebook.queries.shared_sql import (
    BAD_SALE_DATE,
    CLASS,
    CLIENT_DETAILS,
    CONTACTS,
    LABELS,
    SALE_DATE,
    SNAPSHOTS_CTE,
)

_UNION = "\nUNION ALL\n"

LABEL_CONTRACTS = f"""SELECT fecha_carga, empresa, numero_contrato, monto_por_cobrar, valor_en_mora,
    dias_impago, {LABELS}
FROM staging_reporte"""

LABEL_COVERAGE = f"""WITH labelled AS (
    SELECT *, CASE WHEN numero_contrato IS NOT NULL THEN {CLASS} END AS class FROM staging_reporte)
SELECT empresa, fecha_carga, count(*) AS filas, count(*) - count(class) AS sin_contrato,
    count(*) FILTER (class = 'EXCLUIDO') AS excluido,
    count(*) FILTER (class = 'PREVENTIVA') AS preventiva,
    count(*) FILTER (class = 'MORA') AS mora,
    count(class) FILTER (monto_por_cobrar IS NULL OR valor_en_mora IS NULL) AS con_nulo,
    count(class) FILTER (least(monto_por_cobrar, valor_en_mora) < 0) AS con_negativo,
    count(*) FILTER (class = 'EXCLUIDO' AND valor_en_mora > 0) AS mora_sin_saldo
FROM labelled GROUP BY ALL"""

PARSE_SALE_DATES = f"""SELECT fecha_venta, {SALE_DATE} AS fecha,
    CASE WHEN fecha IS NOT NULL THEN 'ok' WHEN {BAD_SALE_DATE} THEN 'invalid' ELSE 'blank' END
        AS estado,
    filas
FROM (SELECT fecha_venta, count(*) AS filas FROM staging_reporte GROUP BY fecha_venta)"""

_NUMBER_PROFILE = """NULL::BIGINT AS vacios, count(*) FILTER (v < 0) AS negativos,
    count(*) FILTER (v = 0) AS ceros, min(v) AS minimo, max(v) AS maximo"""
_TEXT_PROFILE = """count(*) FILTER (lower(trim(v, ' ')) IN ('', 'null')) AS vacios,
    NULL AS negativos, NULL AS ceros, NULL AS minimo, NULL AS maximo"""

QUALITY_PROFILE = _UNION.join(
    f"""SELECT empresa, fecha_carga, '{name}' AS columna, count(*) AS filas,
        count(*) FILTER (v IS NULL) AS nulos,
        {_NUMBER_PROFILE if name in NUMBER_COLUMNS else _TEXT_PROFILE}
    FROM (SELECT *, {name} AS v FROM staging_reporte) GROUP BY empresa, fecha_carga"""
    for name in REPORT_COLUMNS
)

DUPLICATE_CONTRACTS = """SELECT fecha_carga, empresa, numero_contrato, count(*) AS filas,
    count(DISTINCT s) AS versiones
FROM staging_reporte s WHERE numero_contrato IS NOT NULL GROUP BY ALL HAVING filas > 1"""

NATURAL_KEY_CONFLICTS = _UNION.join(
    f"""SELECT fecha_carga, '{key}' AS columna, {key} AS valor,
        count(DISTINCT [{details}]) AS versiones, count(*) AS filas,
        count(DISTINCT empresa) AS empresas
    FROM staging_reporte WHERE {key} IS NOT NULL GROUP BY ALL HAVING versiones > 1"""
    for key, details in {
        "cedula": CLIENT_DETAILS,
        "imei": "marca, modelo",
        "numero_contrato": "fecha_venta, grupo, estado_dispositivo, contrato_refinanciado",
    }.items()
)

CLIENT_CONTACT_LOSS = f"""WITH deciding AS (
    SELECT DISTINCT ON (cedula) * FROM staging_reporte
    ORDER BY cedula, fecha_carga DESC, empresa DESC, numero_contrato, {CLIENT_DETAILS})
SELECT cedula, columna, valor_perdido, empresa, fecha_carga
FROM (UNPIVOT dim_cliente ON {CONTACTS} INTO NAME columna VALUE valor_perdido)
JOIN deciding USING (cedula)
ANTI JOIN (UNPIVOT deciding ON {CONTACTS} INTO NAME columna VALUE kept) USING (cedula, columna)"""

CHECK_TABLE_KEYS = _UNION.join(
    f"""SELECT '{table}' AS tabla, count(*) AS filas, count(*) - count(k) AS sin_clave,
        count(DISTINCT k) AS claves, count(k) - count(DISTINCT k) AS repetidas,
        sin_clave = 0 AND repetidas = 0 AS cumple
    FROM (SELECT {key} AS k FROM {table})"""
    for table, key in {
        **{dimension.name: dimension.natural_key for dimension in DIMENSIONS},
        "fact_snapshot": "fecha_carga || '/' || empresa_key || '/' || numero_contrato",
        "staging_reporte": "fecha_carga || '/' || hex(empresa) || '/' || numero_contrato",
    }.items()
)

CHECK_FOREIGN_KEYS = _UNION.join(
    f"""SELECT '{d.key}' AS columna, count(*) AS filas, count(*) - count(k) AS nulas,
        count(k) FILTER (orphan) AS huerfanas,
        count(DISTINCT k) FILTER (orphan) AS claves_huerfanas,
        min(fecha_carga) FILTER (orphan AND k IS NOT NULL) AS primera_fecha,
        huerfanas = 0 AND (nulas = 0 OR columna NOT IN ('empresa_key', 'contrato_key')) AS cumple
    FROM (SELECT fecha_carga, {d.key} AS k, k NOT IN (SELECT {d.key} FROM {d.name}) AS orphan
          FROM fact_snapshot)""" for d in DIMENSIONS
)

DIMENSION_COUNTS = _UNION.join(f"""SELECT '{d.name}' AS tabla, count(*) AS filas,
        count(*) FILTER ({d.key} IN (SELECT {d.key} FROM fact_snapshot)) AS usadas,
        count(*) FILTER ({d.key} IN (
            SELECT {d.key} FROM fact_snapshot QUALIFY fecha_carga = max(fecha_carga) OVER ()))
            AS usadas_ultimo_dia
    FROM {d.name}""" for d in DIMENSIONS)

SLICE_CATALOG = f"""WITH {SNAPSHOTS_CTE}
SELECT tabla, empresa, fecha_carga, count(*) AS filas, strftime(fecha_carga, '%Y%m') AS periodo,
    date_trunc('month', fecha_carga)::DATE AS desde, last_day(fecha_carga) + 1 AS hasta
FROM (SELECT 'staging_reporte' AS tabla, empresa, fecha_carga FROM staging_reporte
      UNION ALL SELECT 'fact_snapshot', empresa, fecha_carga FROM snapshots)
GROUP BY tabla, empresa, fecha_carga"""

RECONCILE_DISTRIBUTION = f"""WITH {SNAPSHOTS_CTE},
sides AS (
    SELECT *, {LABELS}, -1 AS side FROM staging_reporte WHERE numero_contrato IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 1 AS side FROM snapshots SEMI JOIN staging_reporte USING (empresa, fecha_carga))
SELECT empresa, fecha_carga, clasificacion,
    count(*) FILTER (side < 0) AS esperados, count(*) FILTER (side > 0) AS publicados,
    coalesce(sum(side * monto_por_cobrar), 0) AS dif_por_cobrar,
    coalesce(sum(side * valor_en_mora), 0) AS dif_mora,
    sum(side) = 0 AND dif_por_cobrar = 0 AND dif_mora = 0 AS coincide
FROM sides GROUP BY empresa, fecha_carga, clasificacion"""

RECONCILE_ROW_COUNTS = f"""WITH {SNAPSHOTS_CTE},
counts AS (
    SELECT empresa, fecha_carga, count(*) FILTER (staged) AS filas_staging,
        count(numero_contrato) FILTER (staged) AS con_contrato,
        count(*) FILTER (NOT staged) AS filas_fact
    FROM (SELECT *, true AS staged FROM staging_reporte
          UNION ALL BY NAME SELECT *, false AS staged FROM snapshots)
    GROUP BY ALL),
ledger AS (
    SELECT empresa, fecha_carga, last(filas ORDER BY procesado_at, id) AS filas_ledger
    FROM archivo_procesado GROUP BY ALL)
SELECT empresa, fecha_carga, filas_ledger, filas_staging, con_contrato, filas_fact,
    CASE WHEN filas_staging = 0 THEN 'fact_only' WHEN filas_fact = 0 THEN 'not_loaded'
        WHEN filas_fact = con_contrato THEN 'ok' ELSE 'fact_differs' END AS estado,
    filas_ledger - if(estado = 'fact_only', filas_fact, filas_staging) AS dif_ledger
FROM counts LEFT JOIN ledger USING (empresa, fecha_carga)"""

RESENT_SLICE_DIFF = f"""WITH {SNAPSHOTS_CTE},
a AS (FROM snapshots SEMI JOIN staging_reporte USING (empresa, fecha_carga)),
b AS (
    SELECT DISTINCT ON (fecha_carga, empresa, numero_contrato) *, true AS staged
    FROM staging_reporte SEMI JOIN snapshots USING (empresa, fecha_carga)
    WHERE numero_contrato IS NOT NULL ORDER BY monto_por_cobrar, valor_en_mora, dias_impago)
SELECT fecha_carga, empresa, numero_contrato,
    CASE WHEN a.empresa_key IS NULL THEN 'added' WHEN staged THEN 'changed' ELSE 'removed' END
        AS cambio,
    a.monto_por_cobrar AS por_cobrar_antes, a.valor_en_mora AS mora_antes,
    a.dias_impago AS dias_antes, b.monto_por_cobrar AS por_cobrar_despues,
    b.valor_en_mora AS mora_despues, b.dias_impago AS dias_despues
FROM a FULL JOIN b USING (fecha_carga, empresa, numero_contrato)
WHERE cambio <> 'changed' OR por_cobrar_antes IS DISTINCT FROM por_cobrar_despues
    OR mora_antes IS DISTINCT FROM mora_despues OR dias_antes IS DISTINCT FROM dias_despues"""

_REQUIRED_COLUMNS = {
    **{dimension.name: " ".join(dimension.columns[:2]) for dimension in DIMENSIONS},
    "fact_snapshot": "fecha_carga empresa_key contrato_key numero_contrato clasificacion "
    "estado_dias",
    "staging_reporte": "fecha_carga empresa",
    "job_run": "run_id job_name started_at status",
    "archivo_procesado": "id empresa nombre_archivo hash_archivo procesado_at",
}
_LABELLED_SOURCES = {"fact_snapshot": f"(SELECT *, {LABELS} FROM fact_snapshot)"}

CHECK_REQUIRED_COLUMNS = _UNION.join(
    f"""SELECT '{table}' AS tabla, '{column}' AS columna, count(*) AS filas,
        count(*) - count({column}) AS nulos, count(*) = count({column}) AS cumple
    FROM {_LABELLED_SOURCES.get(table, table)}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

SLICE_VOLUME_ALERT = f"""WITH {SNAPSHOTS_CTE},
taken_in AS (
    FROM staging_reporte UNION ALL BY NAME
    SELECT empresa, fecha_carga FROM archivo_procesado WHERE fecha_carga IS NOT NULL
    QUALIFY filas = 0 AND 1 = row_number() OVER (
        PARTITION BY empresa, fecha_carga ORDER BY procesado_at DESC, id DESC)),
volumes AS (
    SELECT empresa, fecha_carga, is_staged, count(numero_contrato) AS contratos,
        coalesce(sum(monto_por_cobrar) FILTER (numero_contrato IS NOT NULL), 0) AS total_por_cobrar
    FROM (SELECT *, true AS is_staged FROM taken_in UNION ALL BY NAME
          FROM snapshots ANTI JOIN taken_in USING (empresa, fecha_carga))
    GROUP BY ALL),
compared AS (
    SELECT *, median(contratos::DOUBLE) OVER earlier AS usual_contracts,
        median(total_por_cobrar::DOUBLE) OVER earlier AS usual_balance
    FROM volumes WINDOW earlier AS (
        PARTITION BY empresa ORDER BY fecha_carga ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT empresa, fecha_carga, contratos, total_por_cobrar,
    100 * (contratos - usual_contracts) / nullif(usual_contracts, 0) AS pct_contratos,
    100 * (total_por_cobrar - usual_balance) / nullif(usual_balance, 0) AS pct_por_cobrar,
    (abs(pct_contratos) > 20 OR abs(pct_por_cobrar) > 20) IS TRUE AS alerta
FROM compared WHERE is_staged"""
