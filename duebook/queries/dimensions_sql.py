"""DuckDB reference SQL for the dimension queries.

The merge queries omit surrogate keys because the values of new keys are unspecified.
"""

from duebook.queries.shared_sql import (
    ACCEPTED_ROWS_CTES,
    MERGED_DIMENSION_CTES,
    STORED_DIMENSION_CTES,
    TEAM,
    TEAM_HASH,
)

_MERGE_CTES = f"""WITH {STORED_DIMENSION_CTES},
incoming AS (
    SELECT *, dense_rank() OVER (ORDER BY fecha_carga, empresa) AS orden FROM staging_reporte),
{MERGED_DIMENSION_CTES}"""

MERGED_CLIENTS = f"""{_MERGE_CTES}
SELECT *, cedula NOT IN (SELECT cedula FROM old_clients) AS nuevo FROM clients"""

MERGED_DEVICES = f"""{_MERGE_CTES}
SELECT *, imei NOT IN (SELECT imei FROM old_devices) AS nuevo FROM devices"""

MERGED_CONTRACTS = f"""{_MERGE_CTES}
SELECT *, numero_contrato NOT IN (SELECT numero_contrato FROM old_contracts) AS nuevo
FROM contracts"""

MERGED_TEAMS = f"""{_MERGE_CTES}
SELECT *, oficial_credito_hash NOT IN (SELECT oficial_credito_hash FROM old_teams) AS nuevo
FROM teams"""

MERGED_COMPANIES_AND_DISTRIBUTORS = "\nUNION ALL\n".join(
    f"""SELECT 'dim_{name}' AS tabla, {name} AS nombre, bool_and(staged) AS nuevo
    FROM (SELECT {name}, true AS staged FROM staging_reporte
          UNION ALL SELECT {name}, false FROM dim_{name})
    WHERE {name} IS NOT NULL GROUP BY {name}""" for name in ("empresa", "distribuidor")
)

ASSIGN_SURROGATE_KEYS = "\nUNION ALL\n".join(
    f"""SELECT 'dim_{name}' AS tabla, {key} AS clave_natural, fecha_carga, empresa,
        row_number() OVER (ORDER BY fecha_carga, empresa, {key}) AS orden,
        orden + (SELECT greatest(max({name}_key), 0) FROM dim_{name}) AS clave
    FROM (SELECT DISTINCT ON ({key}) * FROM staging_reporte ANTI JOIN dim_{name} USING ({key})
          WHERE {key} IS NOT NULL ORDER BY fecha_carga, empresa)"""
    for name, key in {
        "cliente": "cedula",
        "dispositivo": "imei",
        "contrato": "numero_contrato",
    }.items()
)

STAR_KEY_LOOKUP = f"""SELECT fecha_carga, empresa_key, cliente_key, dispositivo_key, contrato_key,
    oficial_credito_key, distribuidor_key, numero_contrato, imei
FROM (SELECT *, {TEAM_HASH} AS oficial_credito_hash FROM staging_reporte)
JOIN dim_empresa USING (empresa)
JOIN dim_contrato USING (numero_contrato)
LEFT JOIN dim_cliente USING (cedula)
LEFT JOIN dim_dispositivo USING (imei)
LEFT JOIN dim_distribuidor USING (distribuidor)
LEFT JOIN dim_oficiales_credito USING (oficial_credito_hash)"""

COMBINED_TEAMS = f"""SELECT distribuidor, {TEAM}, count(numero_contrato) AS filas,
    coalesce(sum(valor_en_mora) FILTER (numero_contrato IS NOT NULL), 0) AS total_mora
FROM staging_reporte GROUP BY ALL"""

MODEL_MIGRATION_CHECK = f"""WITH {ACCEPTED_ROWS_CTES}
SELECT empresa, clasificacion, count(*) AS filas_antes, count(*) AS filas_despues,
    count(DISTINCT [distribuidor, {TEAM}]) AS gestores,
    count(DISTINCT distribuidor) AS distribuidores, count(DISTINCT {TEAM_HASH}) AS equipos
FROM accepted WHERE numero_contrato IS NOT NULL GROUP BY ALL"""

DATE_DIMENSION = """WITH calendar AS (
    SELECT unnest(generate_series(min(fecha_carga), max(fecha_carga), INTERVAL 1 DAY))::DATE fecha
    FROM fact_snapshot)
SELECT fecha, strftime(fecha, '%Y%m%d')::INT AS fecha_key, year(fecha)::INT AS anio,
    quarter(fecha)::INT AS trimestre, month(fecha)::INT AS mes, day(fecha)::INT AS dia,
    isodow(fecha)::INT AS dia_semana, day(fecha + 1) = 1 AS fin_de_mes,
    count(DISTINCT empresa_key) AS empresas
FROM calendar LEFT JOIN fact_snapshot ON fecha = fecha_carga GROUP BY fecha"""
