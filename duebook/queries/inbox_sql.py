"""The queries on delivered files in DuckDB SQL."""

from duebook.model import NUMBER_COLUMNS, REPORT_COLUMNS
from duebook.queries.shared_sql import BAD_SALE_DATE, LABELS, NUMBERS

_KNOWN_COLUMNS = str(list(REPORT_COLUMNS))
_FIELD_PATTERN = (
    r"""('("(?:[^"]|"")*"|[^"\r\n' || delimitador || ']*)[' || delimitador || ']')"""
)
_UNQUOTED_FIELD = """if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))"""

# Split the CSV record `texto` into field values; null if its quoting is malformed.
_FIELD_VALUES = f"""CASE WHEN length(delimitador) = 1
        AND regexp_full_match(texto || delimitador, '(?:' || {_FIELD_PATTERN} || ')+')
    THEN [{_UNQUOTED_FIELD} FOR f IN regexp_extract_all(texto || delimitador, {_FIELD_PATTERN}, 1)] END"""

# DuckDB has no NFKD normalization. Stripping accents and mapping the ordinal indicators and the
# no-break space is equivalent for Spanish headers.
_NORMALIZED_HEADER = r"""trim(regexp_replace(lower(regexp_replace(
    strip_accents(translate(original, 'ºª' || chr(160), 'oa ')), '[^\x00-\x7F]', '', 'g')),
    '[^a-z0-9]+', '_', 'g'), '_')"""

_TEXT_COLUMNS = ", ".join(
    f"fields[list_position(names, '{n}')] AS {n}" for n in REPORT_COLUMNS
)
_NUMBER_COLUMNS = ", ".join(
    f"max(amount) FILTER (columna = '{n}') AS {n}" for n in NUMBER_COLUMNS
)

FILE_CTES = rf"""reports AS (
    SELECT *, regexp_extract(nombre_archivo, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AS stretch,
        CASE WHEN stretch = '' THEN fecha_recibido
            WHEN stretch NOT LIKE '%0000' THEN try_strptime(stretch, '%d-%m-%Y')::DATE
        END AS fecha_carga,
        row_number() OVER (ORDER BY fecha_recibido, empresa, nombre_archivo, archivo_id) AS orden
    FROM inbox_archivo
    WHERE starts_with(nombre_archivo, 'RV_' || empresa || ' ') AND nombre_archivo LIKE '%.csv'),
contents AS (
    SELECT archivo_id, count(texto) AS registros, concat(encabezado || chr(10),
        string_agg(texto || chr(10), '' ORDER BY registro_id)) AS body
    FROM inbox_archivo LEFT JOIN inbox_registro USING (archivo_id) GROUP BY archivo_id, encabezado),
fingerprints AS (
    SELECT archivo_id, sha256(body) AS hash_archivo, strlen(body) AS bytes_file, registros
    FROM contents),
titles AS (
    SELECT archivo_id, generate_subscripts(fields, 1)::INT AS posicion,
        unnest([ifnull(f, '') FOR f IN fields]) AS original
    FROM (SELECT archivo_id, {_FIELD_VALUES} AS fields
          FROM (SELECT *, regexp_replace(encabezado, '^\x{{FEFF}}', '') texto FROM inbox_archivo))),
bases AS (
    SELECT *, {_NORMALIZED_HEADER} AS folded,
        CASE WHEN folded IN ('n_contrato', 'no_contrato') THEN 'numero_contrato'
            WHEN folded = 'fecha_de_venta' THEN 'fecha_venta' ELSE folded END AS base
    FROM titles),
headers AS (
    SELECT archivo_id, posicion, original, concat(base,
            '_' || nullif(row_number() OVER (PARTITION BY archivo_id, base ORDER BY posicion), 1))
            AS canonico,
        list_contains({_KNOWN_COLUMNS}, canonico) AS conocida
    FROM bases),
layouts AS (
    SELECT archivo_id, list(canonico ORDER BY posicion) AS names,
        count(*) = count(DISTINCT nullif(canonico, '')) AND bool_or(conocida) AS usable
    FROM headers GROUP BY archivo_id),
records AS MATERIALIZED (
    SELECT registro_id, archivo_id, empresa, texto, names, {_FIELD_VALUES} AS fields,
        coalesce(len(fields) = len(names), false) AS well_formed,
        row_number() OVER (PARTITION BY archivo_id ORDER BY registro_id) AS posicion
    FROM inbox_registro JOIN reports USING (archivo_id) JOIN layouts USING (archivo_id)
    WHERE usable),
unified AS (
    SELECT registro_id, archivo_id, empresa, {_TEXT_COLUMNS} FROM records WHERE well_formed),
number_fields AS (
    SELECT registro_id, columna, valor,
        replace(replace(trim(valor, ' '), '.', ''), ',', '.') AS digits,
        CASE WHEN regexp_full_match(digits, '[-+]?([0-9]*\.?[0-9]+|[0-9]+\.)([Ee][-+]?[0-9]+)?')
            THEN TRY_CAST(digits AS DECIMAL(28, 8)) END AS amount,
        amount IS NULL AND lower(trim(ifnull(valor, ''), ' ')) NOT IN ('', 'null') AS invalid
    FROM unified UNPIVOT INCLUDE NULLS (valor FOR columna IN ({NUMBERS}))),
numbers AS (
    SELECT registro_id, {_NUMBER_COLUMNS}, (count(*) FILTER (invalid))::INT AS invalidos
    FROM number_fields GROUP BY registro_id),
faults AS (
    SELECT registro_id, columna, archivo_id, posicion, fallo, valor FROM records JOIN (
        SELECT registro_id, 'texto' AS columna, 'record' AS fallo, texto AS valor
        FROM records WHERE NOT well_formed
        UNION ALL SELECT registro_id, columna, 'number', valor FROM number_fields WHERE invalid
        UNION ALL SELECT registro_id, 'fecha_venta', 'sale_date', fecha_venta
        FROM unified WHERE numero_contrato IS NOT NULL AND {BAD_SALE_DATE}
        UNION ALL SELECT registro_id, 'numero_contrato', 'duplicate', numero_contrato FROM unified
        QUALIFY count(numero_contrato) OVER (PARTITION BY archivo_id, numero_contrato) > 1
    ) USING (registro_id)),
findings AS (
    SELECT *, CASE WHEN fecha_carga IS NULL THEN 'date' WHEN usable IS NOT TRUE THEN 'header'
        ELSE first_fault END AS fallo
    FROM reports JOIN fingerprints USING (archivo_id) LEFT JOIN layouts USING (archivo_id)
    LEFT JOIN (
        SELECT archivo_id, arg_min(fallo,
            list_position(['record', 'number', 'sale_date', 'duplicate'], fallo)) AS first_fault
        FROM faults GROUP BY archivo_id) USING (archivo_id))"""

INBOX_DISCOVERY = f"""WITH {FILE_CTES}
SELECT archivo_id, empresa, nombre_archivo, fecha_carga, stretch <> '' AS fecha_en_nombre, orden
FROM reports"""

FILE_FINGERPRINTS = f"WITH {FILE_CTES} SELECT * FROM fingerprints"

PENDING_FILES = f"""WITH {FILE_CTES}
SELECT archivo_id, empresa, r.nombre_archivo, f.hash_archivo,
    CASE WHEN bool_or(l.nombre_archivo = r.nombre_archivo) THEN 'changed'
        WHEN bool_or(l.hash_archivo = f.hash_archivo) THEN 'renamed' ELSE 'new' END AS motivo
FROM reports r JOIN fingerprints f USING (archivo_id) LEFT JOIN archivo_procesado l USING (empresa)
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (l.nombre_archivo = r.nombre_archivo AND l.hash_archivo = f.hash_archivo) = 0
"""

HEADER_CATALOG = f"WITH {FILE_CTES} SELECT * FROM headers"

LAYOUT_DRIFT = f"""WITH {FILE_CTES},
sequenced AS (
    SELECT archivo_id, empresa, list_sort(list_distinct(names)) AS own,
        lag(archivo_id) OVER arrivals AS anterior_id, lag(own) OVER arrivals AS previous
    FROM reports JOIN layouts USING (archivo_id)
    WINDOW arrivals AS (PARTITION BY empresa ORDER BY orden))
SELECT archivo_id, empresa, anterior_id,
    array_to_string([n FOR n IN own IF n NOT IN {_KNOWN_COLUMNS}], ',') AS desconocidas,
    array_to_string([n FOR n IN list_sort({_KNOWN_COLUMNS}) IF n NOT IN own], ',') AS faltantes,
    if(previous IS NULL, NULL, array_to_string([n FOR n IN own IF n NOT IN previous], ',')) nuevas,
    array_to_string([n FOR n IN previous IF n NOT IN own], ',') AS perdidas
FROM sequenced"""

UNIFY_LAYOUTS = f"WITH {FILE_CTES} SELECT * FROM unified"

PARSE_EUROPEAN_NUMBERS = f"WITH {FILE_CTES} SELECT * FROM numbers"

LABEL_RAW_RECORDS = f"""WITH {FILE_CTES}
SELECT registro_id, archivo_id, numero_contrato, {LABELS},
    registro_id IN (SELECT registro_id FROM number_fields WHERE invalid
        AND columna IN ('monto_por_cobrar', 'valor_en_mora', 'dias_impago')) AS dudoso
FROM numbers JOIN (SELECT registro_id, archivo_id, numero_contrato FROM unified) USING (registro_id)
"""

FILE_VALIDATION = f"""WITH {FILE_CTES}
SELECT archivo_id, empresa, nombre_archivo, registros, fallo FROM findings"""

REJECTED_RECORDS = f"WITH {FILE_CTES} SELECT * FROM faults"

LEDGER_APPEND = f"""WITH {FILE_CTES}
SELECT empresa, nombre_archivo, hash_archivo, id, fecha_carga, filas, false AS nuevo
FROM archivo_procesado
UNION ALL (
    SELECT DISTINCT ON (empresa, nombre_archivo, hash_archivo) empresa, nombre_archivo,
        hash_archivo, orden + (SELECT greatest(max(id), 0) FROM archivo_procesado),
        fecha_carga, registros, true
    FROM findings ANTI JOIN archivo_procesado USING (empresa, nombre_archivo, hash_archivo)
    WHERE fallo IS NULL ORDER BY orden)"""
