"""Reference SQL for the quantification jobs, written for DuckDB.

Each constant states what one job returns as a single plain SQL query over
the lab tables registered as views under their own names
(``peak_exports``, ``export_files``, ``calibration_curves``,
``run_records``). The statements are deliberately direct: recovery
correction, for example, joins every analyte line to every standard of its
sample and averages the pair values. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

# Shared definitions: typed lines, curve parsing and validation, export
# acceptance, the lookup, calibrated rows and recoveries.
PRELUDE_SQL = r"""
WITH
ws AS (SELECT '[\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS cls),
tok AS (SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS t),
lines AS (
  SELECT pe.export_id, pe.line_no, pe.rt, pe.sample_type, pe.received_at, pe.area AS area_text,
         CASE WHEN list_contains(tok.t, pe.compound) THEN NULL ELSE pe.compound END AS variable,
         CASE WHEN list_contains(tok.t, pe.filename) THEN NULL ELSE pe.filename END AS filename,
         CASE WHEN list_contains(tok.t, pe.area) THEN NULL
              WHEN regexp_full_match(pe.area, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(pe.area, '(?i)[+-]?inf(inity)?')
              THEN TRY_CAST(pe.area AS DOUBLE) END AS area_value
  FROM peak_exports pe, tok
),
typed AS (
  SELECT l.*,
         nullif(regexp_extract(l.variable, '([^' || substr(ws.cls, 2, length(ws.cls) - 2) || ']+)', 1), '') AS category,
         coalesce(contains(l.variable, 'ISTD'), false) AS is_standard
  FROM lines l, ws
),
curve_text AS (
  SELECT curve_file, line_no, component, formula, applyto, CAST(amount AS DOUBLE) AS amount,
         regexp_extract(formula, 'lg\(area\)=([0-9.]+)lg\(pmol\)\+([0-9.]+)', 1) AS a_txt,
         regexp_extract(formula, 'lg\(area\)=([0-9.]+)lg\(pmol\)\+([0-9.]+)', 2) AS b_txt
  FROM calibration_curves
),
parsed AS (
  SELECT curve_file, line_no, component, applyto, amount, a_txt,
         coalesce(a_txt <> '', false) AND NOT (regexp_full_match(a_txt, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              AND regexp_full_match(b_txt, '[0-9]+(\.[0-9]*)?|\.[0-9]+')) AS bad_number,
         CASE WHEN coalesce(a_txt <> '', false) AND regexp_full_match(a_txt, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              AND regexp_full_match(b_txt, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN CAST(a_txt AS DOUBLE) END AS a,
         CASE WHEN coalesce(a_txt <> '', false) AND regexp_full_match(a_txt, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              AND regexp_full_match(b_txt, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN CAST(b_txt AS DOUBLE) END AS b
  FROM curve_text
),
file_check AS (
  SELECT curve_file,
         arg_min(CASE WHEN applyto IS NULL THEN 'null_applyto' ELSE 'bad_number' END, line_no)
           FILTER (WHERE applyto IS NULL OR bad_number) AS reason,
         count(*) AS curves,
         count(*) FILTER (WHERE coalesce(a_txt = '', true)) AS unparsed
  FROM parsed GROUP BY curve_file
),
header AS (
  SELECT e.export_id,
         list_transform(string_split(regexp_replace(e.header_line, '^\x{FEFF}', ''), ','),
                        lambda x: regexp_replace(x, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g')) AS names
  FROM export_files e, ws
),
validation AS (
  SELECT e.export_id, e.batch_id, e.export_version, e.file_path, e.curve_file, e.standard_size,
         CASE WHEN NOT (list_contains(h.names, 'Compound') AND list_contains(h.names, 'Filename')
                        AND list_contains(h.names, 'Area')) THEN 'missing_column'
              WHEN e.standard_size IS NULL OR e.standard_size <= 0
                   OR CAST(e.standard_size AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')
                   THEN 'bad_standard_size'
              WHEN f.curve_file IS NULL THEN 'unknown_curve_file'
              WHEN f.reason IS NOT NULL THEN 'invalid_curve_file' END AS reason
  FROM export_files e JOIN header h USING (export_id)
  LEFT JOIN file_check f ON f.curve_file = e.curve_file
),
accepted AS (SELECT * FROM validation WHERE reason IS NULL),
items AS (
  SELECT p.curve_file, p.line_no, p.component, p.a, p.b, p.amount,
         string_split(p.applyto, ',') AS parts,
         unnest(generate_series(1, len(string_split(p.applyto, ',')))) AS item_no
  FROM parsed p JOIN file_check f ON f.curve_file = p.curve_file AND f.reason IS NULL
),
lookup AS (
  SELECT i.curve_file, i.line_no, CAST(i.item_no AS INTEGER) AS item_no,
         regexp_replace(i.parts[i.item_no], '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g') AS category,
         i.component, i.a, i.b, i.amount
  FROM items i, ws
),
acc_lines AS (
  SELECT t.*, a.batch_id, a.curve_file, a.standard_size
  FROM typed t JOIN accepted a USING (export_id)
),
cal0 AS (
  SELECT l.*, k.line_no AS curve_line, k.component, k.a, k.b, k.amount * l.standard_size AS scaled_amount,
         CASE WHEN l.area_value = 0 THEN CAST('-inf' AS DOUBLE)
              WHEN l.area_value > 0 THEN log10(l.area_value) END - k.b AS num
  FROM acc_lines l JOIN lookup k ON k.curve_file = l.curve_file AND k.category = l.category
),
cal1 AS (
  SELECT *, CASE WHEN a = 0 THEN (CASE WHEN num <> 0 THEN sign(num) * CAST('inf' AS DOUBLE) END)
                 ELSE num / a END AS expo
  FROM cal0
),
calibrated AS (
  SELECT * EXCLUDE (num, expo),
         CASE WHEN CAST(pow(10, CASE WHEN CAST(expo AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE expo END) AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE pow(10, CASE WHEN CAST(expo AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE expo END) END AS pmol_es
  FROM cal1
),
unquantified AS (
  SELECT l.* FROM acc_lines l
  WHERE NOT EXISTS (SELECT 1 FROM lookup k WHERE k.curve_file = l.curve_file AND k.category = l.category)
),
rec0 AS (
  SELECT *, CASE WHEN scaled_amount = 0 THEN (CASE WHEN pmol_es <> 0 THEN sign(pmol_es) * CAST('inf' AS DOUBLE) END)
                 ELSE pmol_es / scaled_amount END AS r0
  FROM calibrated WHERE is_standard
),
recoveries AS (SELECT * EXCLUDE (r0), CASE WHEN CAST(r0 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE r0 END AS recovery FROM rec0),
pairs0 AS (
  SELECT c.export_id, c.variable, c.filename, c.line_no, c.pmol_es, r.recovery,
         CASE WHEN r.recovery = 0 THEN (CASE WHEN c.pmol_es <> 0 THEN sign(c.pmol_es) * CAST('inf' AS DOUBLE) END)
              ELSE c.pmol_es / r.recovery END AS v0
  FROM calibrated c LEFT JOIN recoveries r
    ON r.export_id = c.export_id AND r.filename IS NOT DISTINCT FROM c.filename
   AND r.component IS NOT DISTINCT FROM c.component
  WHERE NOT c.is_standard
),
pairs AS (SELECT *, CASE WHEN CAST(v0 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE v0 END AS pmol_es_is FROM pairs0)
"""

RAW_AREA_CELLS_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, filename,
       CASE WHEN CAST(avg(area_value) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(area_value) END AS area
FROM acc_lines GROUP BY ALL
"""

UNQUANTIFIED_CELLS_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, filename,
       CASE WHEN CAST(avg(area_value) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(area_value) END AS area
FROM unquantified GROUP BY ALL
"""

QUANTIFIED_CELLS_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, filename,
       CASE WHEN CAST(avg(pmol_es) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(pmol_es) END AS pmol_es
FROM calibrated GROUP BY ALL
"""

STANDARD_CELLS_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, filename,
       CASE WHEN CAST(avg(pmol_es) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(pmol_es) END AS pmol_es
FROM calibrated WHERE is_standard GROUP BY ALL
"""

CORRECTED_CELLS_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, filename,
       CASE WHEN CAST(avg(pmol_es_is) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(pmol_es_is) END AS pmol_es_is
FROM pairs GROUP BY ALL
"""

CALIBRATED_LINES_SQL = PRELUDE_SQL + r"""
SELECT export_id, line_no, variable, filename, curve_line, component, is_standard, pmol_es
FROM calibrated
"""

RECOVERIES_SQL = PRELUDE_SQL + r"""
SELECT export_id, line_no, variable, filename, component, recovery FROM recoveries
"""

AREA_VALUES_SQL = PRELUDE_SQL + r"""
SELECT export_id, line_no, area_text, area_value FROM lines
"""

COMPOUND_CATEGORIES_SQL = PRELUDE_SQL + r"""
SELECT variable, any_value(category) AS category, any_value(is_standard) AS is_standard, count(*) AS lines
FROM typed GROUP BY variable
"""

EXPORT_VALIDATION_SQL = PRELUDE_SQL + r"""
SELECT export_id, reason IS NULL AS accepted, reason FROM validation
"""

CURVE_FILE_VALIDATION_SQL = PRELUDE_SQL + r"""
SELECT curve_file, reason IS NULL AS valid, reason, curves, unparsed FROM file_check
"""

PARSED_CURVES_SQL = PRELUDE_SQL + r"""
SELECT curve_file, line_no, component, a, b, amount, bad_number FROM parsed
"""

CURVE_LOOKUP_SQL = PRELUDE_SQL + r"""
SELECT curve_file, line_no, item_no, category, component, a, b, amount FROM lookup
"""

EXPORT_CURVE_LOOKUP_SQL = PRELUDE_SQL + r"""
SELECT a.export_id, k.line_no, k.item_no, k.category, k.component, k.a, k.b,
       k.amount * a.standard_size AS scaled_amount
FROM accepted a JOIN lookup k ON k.curve_file = a.curve_file
"""

STANDARD_PAIRING_SQL = PRELUDE_SQL + r"""
SELECT export_id, filename, component,
       count(*) FILTER (WHERE NOT is_standard) AS analytes,
       count(*) FILTER (WHERE is_standard) AS standards,
       (count(*) FILTER (WHERE NOT is_standard)) * (count(*) FILTER (WHERE is_standard)) AS pairs
FROM calibrated GROUP BY ALL
"""

CORRECTION_FACTOR_SQL = PRELUDE_SQL + r"""
SELECT export_id, filename, component, count(*) AS standards,
       CASE WHEN CAST(avg(CASE WHEN recovery = 0 THEN CAST('inf' AS DOUBLE) ELSE 1.0 / recovery END) AS VARCHAR) IN ('nan', '-nan')
            THEN NULL
            ELSE avg(CASE WHEN recovery = 0 THEN CAST('inf' AS DOUBLE) ELSE 1.0 / recovery END) END
         AS inv_recovery_mean
FROM recoveries GROUP BY ALL
"""

UNMATCHED_CATEGORIES_SQL = PRELUDE_SQL + r"""
SELECT curve_file, category, count(*) AS lines, count(DISTINCT export_id) AS exports,
       count(*) FILTER (WHERE is_standard) AS standards
FROM unquantified GROUP BY ALL
"""

MISSING_STANDARD_SAMPLES_SQL = PRELUDE_SQL + r"""
, groups AS (
  SELECT export_id, filename, component,
         count(*) FILTER (WHERE NOT is_standard) AS analytes,
         count(*) FILTER (WHERE is_standard) AS standard_rows
  FROM calibrated GROUP BY export_id, filename, component
), usable AS (
  SELECT export_id, filename, component, count(recovery) AS usable
  FROM recoveries GROUP BY export_id, filename, component
)
SELECT g.export_id, g.filename, g.component, g.analytes,
       CASE WHEN g.standard_rows = 0 THEN 'no_standard' ELSE 'standard_unusable' END AS reason
FROM groups g LEFT JOIN usable u
  ON u.export_id = g.export_id AND u.filename IS NOT DISTINCT FROM g.filename
 AND u.component IS NOT DISTINCT FROM g.component
WHERE g.analytes > 0 AND coalesce(u.usable, 0) = 0
"""

REPLICATE_PEAKS_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, filename, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
       min(area_value) AS min_area, max(area_value) AS max_area
FROM typed GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_LINES_SQL = r"""
SELECT export_id, count(*) - count(DISTINCT line_no) AS extra_copies,
       count(DISTINCT line_no) FILTER (WHERE copies > 1) AS lines_affected
FROM (SELECT export_id, line_no, count(*) OVER (PARTITION BY export_id, line_no) AS copies FROM peak_exports)
GROUP BY export_id HAVING count(*) > count(DISTINCT line_no)
"""

LATE_LINES_SQL = r"""
SELECT p.export_id, count(*) AS lines,
       count(*) FILTER (WHERE p.received_at > e.exported_at + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (WHERE p.received_at < e.exported_at) AS early,
       max(p.received_at) AS last_received,
       (epoch_us(max(p.received_at)) - epoch_us(any_value(e.exported_at))) / 3600000000.0 AS max_delay_hours
FROM peak_exports p JOIN export_files e USING (export_id)
GROUP BY p.export_id
"""

EXPORT_HEADER_COLUMNS_SQL = PRELUDE_SQL + r"""
SELECT export_id, names,
       list_contains(names, 'Compound') AND list_contains(names, 'Filename') AND list_contains(names, 'Area')
         AS has_required,
       CAST(nullif(list_position(names, 'Area'), 0) AS INTEGER) AS area_position
FROM header
"""

OVERLAPPING_CURVE_ITEMS_SQL = PRELUDE_SQL + r"""
SELECT curve_file, category AS item, count(*) AS claims, list_sort(list_distinct(list(line_no))) AS curve_lines
FROM lookup WHERE category <> '' GROUP BY ALL HAVING count(*) > 1
"""

INGEST_PEAK_LINES_SQL = PRELUDE_SQL + r"""
SELECT export_id, line_no, variable, filename, area_value, category, is_standard, rt FROM acc_lines
"""

CLASS_TOTALS_SQL = PRELUDE_SQL + r"""
, cells AS (
  SELECT export_id, variable, filename,
         CASE WHEN CAST(avg(pmol_es_is) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(pmol_es_is) END AS v
  FROM pairs GROUP BY ALL
), typed_cells AS (
  SELECT c.*, nullif(regexp_extract(c.variable, '([^' || substr(ws.cls, 2, length(ws.cls) - 2) || ']+)', 1), '') AS category
  FROM cells c, ws
)
SELECT export_id, filename, category,
       CASE WHEN CAST(sum(v) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sum(v) END AS total_pmol,
       count(v) AS compounds
FROM typed_cells GROUP BY ALL
"""

RECOVERY_SUMMARY_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, component, count(*) AS lines,
       count(*) FILTER (WHERE recovery = 0) AS zero,
       count(*) FILTER (WHERE isinf(recovery)) AS infinite,
       count(*) FILTER (WHERE recovery IS NULL) AS missing,
       min(recovery) FILTER (WHERE NOT isinf(recovery)) AS min_recovery,
       max(recovery) FILTER (WHERE NOT isinf(recovery)) AS max_recovery,
       avg(recovery) FILTER (WHERE NOT isinf(recovery)) AS mean_recovery
FROM recoveries GROUP BY ALL
"""

RECOVERY_OUT_OF_RANGE_SQL = PRELUDE_SQL + r"""
SELECT *, CASE WHEN recovery IS NULL THEN 'missing' WHEN recovery < 0.5 THEN 'low' ELSE 'high' END AS problem
FROM (SELECT export_id, variable, filename, component,
             CASE WHEN CAST(avg(recovery) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(recovery) END AS recovery
      FROM recoveries GROUP BY ALL)
WHERE recovery IS NULL OR recovery < 0.5 OR recovery > 1.5
"""

REPLICATE_PEAKS_SQL = PRELUDE_SQL + r"""
SELECT export_id, variable, filename, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
       min(area_value) AS min_area, max(area_value) AS max_area
FROM typed GROUP BY ALL HAVING count(*) >= 2
"""

EXPORT_PROFILE_SQL = PRELUDE_SQL + r"""
SELECT e.export_id, coalesce(p.lines, 0) AS lines, coalesce(p.samples, 0) AS samples,
       coalesce(p.compounds, 0) AS compounds, coalesce(p.null_areas, 0) AS null_areas,
       coalesce(p.standards, 0) AS standards, p.first_received, p.last_received
FROM export_files e LEFT JOIN (
  SELECT export_id, count(*) AS lines, count(DISTINCT filename) AS samples, count(DISTINCT variable) AS compounds,
         count(*) FILTER (WHERE area_value IS NULL) AS null_areas,
         count(*) FILTER (WHERE is_standard) AS standards,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM typed GROUP BY export_id) p USING (export_id)
"""

UNMATCHED_CATEGORIES_SQL = PRELUDE_SQL + r"""
SELECT curve_file, category, count(*) AS lines, count(DISTINCT export_id) AS exports,
       count(*) FILTER (WHERE is_standard) AS standards
FROM unquantified GROUP BY ALL
"""

NEAR_MISS_COMPOUNDS_SQL = PRELUDE_SQL + r"""
SELECT u.curve_file, u.category, k.item, u.lines
FROM (SELECT curve_file, category, count(*) AS lines FROM unquantified
      WHERE category IS NOT NULL GROUP BY ALL) u
JOIN (SELECT DISTINCT curve_file, category AS item FROM lookup) k
  ON k.curve_file = u.curve_file AND upper(k.item) = upper(split_part(u.category, '(', 1))
"""

CURVE_USAGE_SQL = PRELUDE_SQL + r"""
SELECT l.curve_file, l.line_no,
       coalesce(x.exports, 0) AS exports, coalesce(c.lines, 0) AS lines, coalesce(c.standards, 0) AS standards
FROM (SELECT DISTINCT curve_file, line_no FROM lookup) l
LEFT JOIN (SELECT curve_file, count(*) AS exports FROM accepted GROUP BY ALL) x USING (curve_file)
LEFT JOIN (SELECT curve_file, curve_line AS line_no, count(*) AS lines,
                  count(*) FILTER (WHERE is_standard) AS standards
           FROM calibrated GROUP BY ALL) c USING (curve_file, line_no)
"""

LATE_LINES_SQL = r"""
SELECT p.export_id, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(p.received_at) - epoch_us(e.exported_at) > 86400000000) AS late,
       count(*) FILTER (WHERE p.received_at < e.exported_at) AS early,
       max(p.received_at) AS last_received,
       (epoch_us(max(p.received_at)) - epoch_us(any_value(e.exported_at))) / 3600000000.0 AS max_delay_hours
FROM peak_exports p JOIN export_files e USING (export_id)
GROUP BY p.export_id
"""

RESTART_PENDING_EXPORTS_SQL = PRELUDE_SQL + r"""
SELECT a.export_id,
       CASE WHEN count(r.run_id) = 0 THEN 'never_run'
            WHEN NOT coalesce(bool_or(r.status = 'succeeded' AND r.files_written = 5), false) THEN 'incomplete'
            ELSE 'changed' END AS state,
       max(r.run_at) AS last_run_at
FROM accepted a LEFT JOIN run_records r USING (export_id)
GROUP BY a.export_id
HAVING NOT coalesce(bool_or(r.status = 'succeeded' AND r.files_written = 5
                            AND r.curve_file = a.curve_file AND r.standard_size = a.standard_size), false)
"""

VERSION_CHANGES_SQL = PRELUDE_SQL + r"""
, cells AS (
  SELECT export_id, variable, filename, avg(area_value) AS area FROM typed GROUP BY ALL
), chain AS (
  SELECT batch_id, export_id,
         lag(export_id) OVER (PARTITION BY batch_id ORDER BY export_version, export_id) AS prev_id
  FROM export_files
), newer AS (
  SELECT ch.batch_id, ch.export_id, c.variable, c.filename, c.area
  FROM chain ch JOIN cells c USING (export_id) WHERE ch.prev_id IS NOT NULL
), older AS (
  SELECT ch.batch_id, ch.export_id, c.variable, c.filename, c.area
  FROM chain ch JOIN cells c ON c.export_id = ch.prev_id
)
SELECT coalesce(n.batch_id, o.batch_id) AS batch_id, coalesce(n.export_id, o.export_id) AS export_id,
       CASE WHEN n.export_id IS NOT NULL THEN n.variable ELSE o.variable END AS variable,
       CASE WHEN n.export_id IS NOT NULL THEN n.filename ELSE o.filename END AS filename,
       CASE WHEN o.export_id IS NULL THEN 'added' WHEN n.export_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.area AS old_area, n.area AS new_area
FROM newer n FULL OUTER JOIN older o
  ON n.export_id = o.export_id AND n.variable IS NOT DISTINCT FROM o.variable
 AND n.filename IS NOT DISTINCT FROM o.filename
WHERE n.export_id IS NULL OR o.export_id IS NULL OR n.area IS DISTINCT FROM o.area
"""

TOP_COMPOUNDS_PER_SAMPLE_SQL = PRELUDE_SQL + r"""
, cells AS (
  SELECT export_id, variable, filename,
         CASE WHEN CAST(avg(pmol_es_is) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(pmol_es_is) END AS v
  FROM pairs GROUP BY ALL
)
SELECT export_id, filename, CAST(top_rank AS INTEGER) AS top_rank, variable, v AS pmol_es_is FROM (
  SELECT *, row_number() OVER (PARTITION BY export_id, filename
                               ORDER BY v DESC, variable ASC NULLS LAST) AS top_rank
  FROM cells WHERE v IS NOT NULL)
WHERE top_rank <= 5
"""

QC_VARIATION_SQL = PRELUDE_SQL + r"""
, cells AS (
  SELECT export_id, variable, filename, avg(pmol_es_is) AS v FROM pairs GROUP BY ALL
), qc AS (
  SELECT DISTINCT export_id, filename FROM typed WHERE sample_type = 'QC'
)
SELECT c.export_id, c.variable, count(*) AS qc_samples, avg(c.v) AS mean_pmol,
       CASE WHEN count(*) >= 2 AND avg(c.v) <> 0 THEN stddev_samp(c.v) / avg(c.v) END AS cv
FROM cells c JOIN qc ON qc.export_id = c.export_id AND qc.filename IS NOT DISTINCT FROM c.filename
WHERE c.v IS NOT NULL AND NOT isinf(c.v) AND CAST(c.v AS VARCHAR) NOT IN ('nan', '-nan')
GROUP BY ALL
"""

LATEST_VERSION_RESULTS_SQL = PRELUDE_SQL + r"""
, newest AS (
  SELECT batch_id, export_id FROM (
    SELECT batch_id, export_id,
           row_number() OVER (PARTITION BY batch_id ORDER BY export_version DESC, export_id DESC) AS rk
    FROM accepted) WHERE rk = 1
)
SELECT n.batch_id, p.export_id, p.variable, p.filename,
       CASE WHEN CAST(avg(p.pmol_es_is) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(p.pmol_es_is) END AS pmol_es_is
FROM pairs p JOIN newest n USING (export_id) GROUP BY ALL
"""

# Lines and cells of the five results, and their axes.
_RESULTS_SQL = PRELUDE_SQL + r"""
, result_lines AS (
  SELECT export_id, '_01subset' AS suffix, variable, filename, line_no FROM acc_lines
  UNION ALL SELECT export_id, '_02unquantified', variable, filename, line_no FROM unquantified
  UNION ALL SELECT export_id, '_03quantified', variable, filename, line_no FROM calibrated
  UNION ALL SELECT export_id, '_04standards', variable, filename, line_no FROM calibrated WHERE is_standard
  UNION ALL SELECT export_id, '_matrix', variable, filename, line_no FROM calibrated WHERE NOT is_standard
), row_axis AS (
  SELECT export_id, suffix, variable, first_line,
         CAST(rank() OVER (PARTITION BY export_id, suffix ORDER BY first_line) AS INTEGER) AS row_rank
  FROM (SELECT export_id, suffix, variable, min(line_no) AS first_line FROM result_lines GROUP BY ALL)
), col_axis AS (
  SELECT export_id, suffix, filename, first_line,
         CAST(rank() OVER (PARTITION BY export_id, suffix ORDER BY first_line) AS INTEGER) AS col_rank
  FROM (SELECT export_id, suffix, filename, min(line_no) AS first_line FROM result_lines GROUP BY ALL)
), result_cells AS (
  SELECT export_id, '_01subset' AS suffix, variable, filename, avg(area_value) AS value FROM acc_lines GROUP BY ALL
  UNION ALL
  SELECT export_id, '_02unquantified', variable, filename, avg(area_value) FROM unquantified GROUP BY ALL
  UNION ALL
  SELECT export_id, '_03quantified', variable, filename, avg(pmol_es) FROM calibrated GROUP BY ALL
  UNION ALL
  SELECT export_id, '_04standards', variable, filename, avg(pmol_es) FROM calibrated WHERE is_standard GROUP BY ALL
  UNION ALL
  SELECT export_id, '_matrix', variable, filename, avg(pmol_es_is) FROM pairs GROUP BY ALL
)
"""

COMPOUND_AXIS_SQL = _RESULTS_SQL + r"""
SELECT export_id, suffix, variable, first_line, row_rank FROM row_axis
"""

SAMPLE_AXIS_SQL = _RESULTS_SQL + r"""
SELECT export_id, suffix, filename, first_line, col_rank FROM col_axis
"""

DENSE_MATRIX_CELLS_SQL = _RESULTS_SQL + r"""
SELECT r.export_id, r.suffix, r.row_rank, c.col_rank, r.variable, c.filename,
       CASE WHEN CAST(v.value AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE v.value END AS value
FROM row_axis r JOIN col_axis c ON c.export_id = r.export_id AND c.suffix = r.suffix
LEFT JOIN result_cells v
  ON v.export_id = r.export_id AND v.suffix = r.suffix
 AND v.variable IS NOT DISTINCT FROM r.variable AND v.filename IS NOT DISTINCT FROM c.filename
"""

FULL_EXPORT_SQL = _RESULTS_SQL + r"""
, frames AS (
  SELECT a.export_id, s.suffix,
         regexp_replace(regexp_extract(a.file_path, '([^/\\]*)$', 1), '\.[^.]*$', '') || s.suffix || '.csv'
           AS output_name
  FROM accepted a,
       (SELECT unnest(['_01subset', '_02unquantified', '_03quantified', '_04standards', '_matrix']) AS suffix) s
)
SELECT f.export_id, f.suffix, f.output_name,
       (SELECT count(*) FROM row_axis r WHERE r.export_id = f.export_id AND r.suffix = f.suffix) AS compounds,
       (SELECT count(*) FROM col_axis c WHERE c.export_id = f.export_id AND c.suffix = f.suffix) AS samples
FROM frames f
"""

COMPOUND_OVERVIEW_SQL = PRELUDE_SQL + r"""
, newest AS (
  SELECT batch_id, export_id FROM (
    SELECT batch_id, export_id,
           row_number() OVER (PARTITION BY batch_id ORDER BY export_version DESC, export_id DESC) AS rk
    FROM accepted) WHERE rk = 1
), cells AS (
  SELECT n.batch_id, p.export_id, p.variable, p.filename,
         CASE WHEN CAST(avg(p.pmol_es_is) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg(p.pmol_es_is) END AS v
  FROM pairs p JOIN newest n USING (export_id) GROUP BY ALL
)
SELECT variable, count(DISTINCT batch_id) AS batches,
       count(v) FILTER (WHERE NOT isinf(v)) AS samples,
       count(v) FILTER (WHERE isinf(v)) AS inf_cells,
       avg(v) FILTER (WHERE NOT isinf(v)) AS mean_pmol,
       min(v) FILTER (WHERE NOT isinf(v)) AS min_pmol,
       max(v) FILTER (WHERE NOT isinf(v)) AS max_pmol,
       median(v) FILTER (WHERE NOT isinf(v)) AS median_pmol
FROM cells GROUP BY variable
"""

# Streaming jobs: once every line has arrived, their results equal these.
STREAM_RAW_AREA_CELLS_SQL = RAW_AREA_CELLS_SQL
STREAM_CORRECTED_CELLS_SQL = CORRECTED_CELLS_SQL
STREAM_ARRIVAL_WINDOWS_SQL = r"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
       count(*) AS lines, count(DISTINCT export_id) AS exports
FROM peak_exports GROUP BY 1
"""

STANDARD_DRIFT_SQL = PRELUDE_SQL + r"""
, samples AS (
  SELECT export_id, variable, component, filename, min(line_no) AS first_line,
         CASE WHEN isfinite(avg(recovery)) THEN avg(recovery) END AS recovery
  FROM recoveries GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY export_id, variable, component
                               ORDER BY first_line, filename NULLS FIRST) AS x
  FROM samples
), sums AS (
  SELECT export_id, variable, component, count(*) AS samples, count(recovery) AS measured,
         regr_slope(recovery, x) AS slope, regr_intercept(recovery, x) AS base
  FROM numbered GROUP BY ALL
), line AS (
  SELECT export_id, variable, component, samples, measured,
         CASE WHEN measured >= 2 THEN base + slope END AS start_recovery,
         CASE WHEN measured >= 2 THEN base + slope * samples END AS end_recovery
  FROM sums
)
SELECT *, end_recovery < 0.8 * start_recovery AS declining FROM line
"""

EXPORT_SUMMARY_BY_INSTRUMENT_SQL = PRELUDE_SQL + r"""
, exports AS (
  SELECT e.export_id, e.instrument, CAST(date_trunc('month', e.exported_at) AS DATE) AS month, v.reason IS NULL AS ok
  FROM export_files e JOIN validation v USING (export_id)
), n AS (SELECT export_id, count(*) AS lines FROM peak_exports GROUP BY ALL
), med AS (
  SELECT e.instrument, e.month, median(r.recovery) AS m
  FROM exports e JOIN recoveries r USING (export_id) WHERE isfinite(r.recovery) GROUP BY ALL
), totals AS (
  SELECT instrument, month, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected,
         CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines
  FROM exports LEFT JOIN n USING (export_id) GROUP BY ALL
)
SELECT t.instrument, t.month, t.accepted, t.rejected, t.lines, med.m AS median_recovery
FROM totals t LEFT JOIN med ON med.instrument IS NOT DISTINCT FROM t.instrument AND med.month = t.month
"""

# The corrected cells twice: once over the tables as they are, once over what the last complete run saw.
DELIVERED_VS_CURRENT_SQL = r"""
WITH runs AS (
  SELECT * FROM run_records WHERE status = 'succeeded' AND files_written = 5
  QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY run_at DESC, run_id DESC) = 1
), now_cells AS (""" + CORRECTED_CELLS_SQL + r"""
), usable AS (""" + EXPORT_VALIDATION_SQL + r"""
), old_cells AS (
  WITH export_files AS (
    SELECT e.* REPLACE (r.curve_file AS curve_file, r.standard_size AS standard_size)
    FROM main.export_files e JOIN runs r USING (export_id)
  ), peak_exports AS (
    SELECT p.* FROM main.peak_exports p JOIN runs r USING (export_id) WHERE p.received_at <= r.run_at
  ), """ + CORRECTED_CELLS_SQL.strip().removeprefix("WITH") + r"""
), cells AS (
  SELECT export_id, variable, filename, max(old) AS old_pmol, max(new) AS new_pmol
  FROM (SELECT export_id, variable, filename, pmol_es_is AS old, NULL AS new FROM old_cells
        UNION ALL SELECT export_id, variable, filename, NULL, pmol_es_is FROM now_cells)
  GROUP BY ALL
)
SELECT c.export_id, c.variable, c.filename, r.run_id, c.old_pmol, c.new_pmol,
       CASE WHEN c.old_pmol = 0 THEN CASE WHEN c.new_pmol > 0 THEN CAST('inf' AS DOUBLE) END
            WHEN isinf(c.old_pmol) AND isinf(c.new_pmol) THEN NULL
            ELSE c.new_pmol / c.old_pmol END AS ratio
FROM cells c JOIN runs r USING (export_id) JOIN usable u ON u.export_id = c.export_id AND u.accepted
"""

ALIGNED_STUDY_RESULTS_SQL = r"""
WITH latest AS (""" + LATEST_VERSION_RESULTS_SQL + r"""
), qc AS (
  SELECT DISTINCT export_id, filename FROM peak_exports WHERE sample_type = 'QC'
), levels AS (
  SELECT l.batch_id, l.variable, median(l.pmol_es_is) AS qc_pmol
  FROM latest l JOIN qc USING (export_id, filename)
  WHERE l.pmol_es_is > 0 AND isfinite(l.pmol_es_is) GROUP BY ALL
), targets AS (SELECT variable, median(qc_pmol) AS target FROM levels GROUP BY ALL)
SELECT l.batch_id, l.export_id, l.variable, l.filename, l.pmol_es_is, v.qc_pmol,
       l.pmol_es_is * t.target / v.qc_pmol AS aligned_pmol
FROM latest l
LEFT JOIN levels v ON v.batch_id = l.batch_id AND v.variable IS NOT DISTINCT FROM l.variable
LEFT JOIN targets t ON t.variable IS NOT DISTINCT FROM l.variable
"""

DRIFT_CORRECTED_RESULTS_SQL = PRELUDE_SQL + r"""
, sums AS (
  SELECT export_id, variable, filename, avg(pmol_es_is) AS p, min(line_no) AS first_line FROM pairs GROUP BY ALL
), cells AS (
  SELECT export_id, variable, filename, CASE WHEN CAST(p AS VARCHAR) NOT IN ('nan', '-nan') THEN p END AS p,
         row_number() OVER (PARTITION BY export_id, variable ORDER BY first_line) AS injection
  FROM sums
), points AS (
  SELECT * FROM cells SEMI JOIN (SELECT export_id, filename FROM peak_exports WHERE sample_type = 'QC') q
    USING (export_id, filename) WHERE p > 0 AND isfinite(p)
), near AS (
  SELECT c.export_id, c.variable, c.filename, c.injection, c.p, median(q.p) AS usual,
         max(q.injection) FILTER (WHERE q.injection <= c.injection) AS i0,
         arg_max(q.p, q.injection) FILTER (WHERE q.injection <= c.injection) AS p0,
         min(q.injection) FILTER (WHERE q.injection >= c.injection) AS i1,
         arg_min(q.p, q.injection) FILTER (WHERE q.injection >= c.injection) AS p1
  FROM cells c LEFT JOIN points q ON q.export_id = c.export_id AND q.variable = c.variable GROUP BY ALL
), levels AS (
  SELECT *, CASE WHEN i0 < i1 THEN p0 + (injection - i0) / (i1 - i0) * (p1 - p0) ELSE coalesce(p0, p1) END AS qc_level
  FROM near
)
SELECT export_id, variable, filename, injection, p AS pmol_es_is, qc_level, p * usual / qc_level AS drift_pmol FROM levels
"""

RESULT_PROVENANCE_SQL = PRELUDE_SQL + r"""
, traced AS (
  SELECT c.export_id, c.variable, c.filename, c.curve_file, c.line_no, c.curve_line,
         r.line_no AS standard_line, r.curve_line AS standard_curve
  FROM calibrated c LEFT JOIN recoveries r
    ON r.export_id = c.export_id AND r.filename IS NOT DISTINCT FROM c.filename
   AND r.component IS NOT DISTINCT FROM c.component
  WHERE NOT c.is_standard
), lists AS (
  SELECT export_id, variable, filename, max(curve_file) AS curve_file,
         list_sort(list_distinct(list(line_no))) AS peak_lines,
         list_sort(list_distinct(list(standard_line))) AS standard_lines,
         list_sort(list_distinct(list_concat(list(curve_line), list(standard_curve)))) AS curve_lines
  FROM traced GROUP BY ALL
), cells AS (
  SELECT export_id, variable, filename, avg(pmol_es_is) AS p FROM pairs GROUP BY ALL
)
SELECT l.export_id, l.variable, l.filename,
       CASE WHEN CAST(c.p AS VARCHAR) NOT IN ('nan', '-nan') THEN c.p END AS pmol_es_is,
       l.curve_file, l.peak_lines, l.standard_lines, l.curve_lines
FROM lists l JOIN cells c ON c.export_id = l.export_id AND c.variable = l.variable
  AND c.filename IS NOT DISTINCT FROM l.filename
"""

STUDY_RELEASE_SQL = r"""
WITH aligned AS (""" + ALIGNED_STUDY_RESULTS_SQL + r"""
), qc AS (
  SELECT DISTINCT export_id, filename FROM peak_exports WHERE sample_type = 'QC'
), other AS (
  SELECT DISTINCT export_id, filename FROM peak_exports WHERE sample_type IN ('QC', 'Blank')
), study AS (
  SELECT * FROM aligned ANTI JOIN other USING (export_id, filename) WHERE filename IS NOT NULL
), variation AS (
  SELECT variable, CASE WHEN avg(aligned_pmol) <> 0 THEN stddev_samp(aligned_pmol) / avg(aligned_pmol) END AS qc_cv
  FROM aligned SEMI JOIN qc USING (export_id, filename) WHERE isfinite(aligned_pmol) GROUP BY ALL
), detections AS (
  SELECT variable, count(*) AS detected FROM study WHERE pmol_es_is > 0 AND isfinite(pmol_es_is) GROUP BY ALL
), counts AS (
  SELECT b.variable, count(DISTINCT (s.batch_id, s.filename)) FILTER (WHERE s.batch_id IS NOT NULL) AS samples
  FROM (SELECT DISTINCT batch_id, variable FROM aligned) b
  LEFT JOIN (SELECT DISTINCT batch_id, filename FROM study) s ON s.batch_id = b.batch_id GROUP BY ALL
)
SELECT c.variable, v.qc_cv, c.samples, coalesce(d.detected, 0) AS detected,
       coalesce(v.qc_cv <= 0.3 AND coalesce(d.detected, 0) >= 0.8 * c.samples AND c.samples > 0, false) AS released
FROM counts c LEFT JOIN variation v USING (variable) LEFT JOIN detections d USING (variable)
"""
