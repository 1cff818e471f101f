"""Text-to-Parquet ingestion jobs. Each job reads its result back from the tables it writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from peakpay.operators.lines import explode_lines
from peakpay.plans.feeds import load_feeds
from peakpay.plans.ingest import load_files, load_strictly, load_with_quarantine
from peakpay.plans.resumable import ResumableLoad, control_totals
from peakpay.queries.shared import (
    FIELDS,
    VALIDATED_LINES,
    LOADED_RECORDS,
    RECORD_COLUMNS_SQL,
    is_integer_sql,
    validated_salary_lines_sql,
    read_table,
)
from peakpay.queries.text import FLOATING_SYNTAX, UPLOAD_LINES_SQL
from peakpay.schemas import BADGE_SCHEMA, PAYSLIP_SCHEMA
from peakpay.sources.parquet import PLAIN
from peakpay.sources.scratch import new_scratch_path


def loaded_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a payroll export in one all-or-nothing pass. An invalid line raises an error naming its file."""
    return load_strictly(
        read_table(spark, data_dir, "salary_export_lines"),
        new_scratch_path(spark, "export"),
    )


LOADED_EXPORT_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM {validated_salary_lines_sql('salary_export_lines')} WHERE line <> ''"


def loaded_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load many small whole-text uploads into one table, accepting or rejecting each upload in full."""
    lines = explode_lines(read_table(spark, data_dir, "salary_uploads"), "file_text")
    return load_files(
        lines, new_scratch_path(spark, "uploads"), file_key="upload_id"
    ).records


LOADED_UPLOADS_SQL = f"""
WITH upload_lines AS ({UPLOAD_LINES_SQL})
SELECT upload_id, {RECORD_COLUMNS_SQL} FROM {validated_salary_lines_sql("upload_lines")}
QUALIFY bool_and(valid) OVER (PARTITION BY upload_id)
"""


def loaded_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payslip files, whose schema includes nullable, boolean, floating-point and string columns."""
    lines = read_table(spark, data_dir, "feed_lines").filter(col("feed") == "payslip")
    return load_files(
        lines, new_scratch_path(spark, "payslips"), PAYSLIP_SCHEMA
    ).records


_PADDING_AND_SUFFIX = r"'[\x00-\x20]|[fFdD][\x00-\x20]*$'"

LOADED_PAYSLIPS_SQL = f"""
SELECT file_id, try_cast(f[1] AS INT) AS employee_id, lower(nullif(f[2], '')) = 'true' AS full_time,
       coalesce(try_cast(hours_text AS FLOAT), sign(try_cast(hours_text AS DOUBLE)) * 'inf'::FLOAT) AS hours,
       try_cast(regexp_replace(f[4], {_PADDING_AND_SUFFIX}, '', 'g') AS DOUBLE) AS gross_pay,
       nullif(f[5], '') AS cost_center, nullif(f[6], '') AS remark, try_cast(f[7] AS BIGINT) AS payslip_id
FROM (
    SELECT file_id, {FIELDS} AS f, regexp_replace(f[3], {_PADDING_AND_SUFFIX}, '', 'g') AS hours_text
    FROM feed_lines WHERE feed = 'payslip' AND line <> '')
QUALIFY bool_and(len(f) = 7 AND {is_integer_sql("f[1]", "INT")} AND {is_integer_sql("f[7]", "BIGINT")}
                 AND (f[3] = '' OR regexp_full_match(f[3], {FLOATING_SYNTAX}))
                 AND (f[4] = '' OR regexp_full_match(f[4], {FLOATING_SYNTAX}))) OVER (PARTITION BY file_id)
"""


def loaded_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the badge files without compression or dictionary encoding, and return rows with hex-encoded tokens."""
    lines = read_table(spark, data_dir, "feed_lines").filter(col("feed") == "badge")
    badges = load_files(
        lines, new_scratch_path(spark, "badges"), BADGE_SCHEMA, encoding=PLAIN
    ).records
    return badges.select(
        "file_id", "employee_id", F.hex("token").alias("token_hex"), "active"
    )


LOADED_BADGES_SQL = f"""
SELECT file_id, try_cast(f[1] AS INT) AS employee_id, hex(nullif(f[2], '')) AS token_hex,
       lower(f[3]) = 'true' AS active
FROM (SELECT file_id, {FIELDS} AS f FROM feed_lines WHERE feed = 'badge' AND line <> '')
QUALIFY bool_and(len(f) = 3 AND {is_integer_sql("f[1]", "INT")}) OVER (PARTITION BY file_id)
"""


def feed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed into a separate table using its declared schema, and return each file's load status."""
    lines = read_table(spark, data_dir, "feed_lines")
    schemas = read_table(spark, data_dir, "feed_schemas")
    return load_feeds(lines, schemas, new_scratch_path(spark, "feeds"))


FEED_LOAD_REPORT_SQL = f"""
WITH judged AS (
    SELECT feed, file_id, line, field_list IS NULL AS undeclared,
           list_contains([field.field_type NOT IN ('int', 'long', 'float', 'double', 'boolean', 'string', 'bytes')
                          FOR field IN field_list], true) AS unsupported,
           line <> '' AND (len(f) <> len(field_list) OR list_contains(list_transform(field_list, lambda field, i:
               CASE WHEN f[i] = '' THEN NOT field.is_required
                    WHEN field.field_type = 'int' THEN {is_integer_sql("f[i]", "INT")}
                    WHEN field.field_type = 'long' THEN {is_integer_sql("f[i]", "BIGINT")}
                    WHEN field.field_type IN ('float', 'double') THEN regexp_full_match(f[i], {FLOATING_SYNTAX})
                    ELSE true END), false)) AS bad
    FROM (SELECT *, {FIELDS} AS f FROM feed_lines) LEFT JOIN feed_schemas USING (feed))
SELECT feed, file_id,
       CASE WHEN bool_or(undeclared) THEN 'no_schema' WHEN bool_or(unsupported) THEN 'unsupported_type'
            WHEN bool_or(bad) THEN 'bad_line' ELSE 'loaded' END AS status,
       CASE WHEN status = 'loaded' THEN count(*) FILTER (line <> '') ELSE 0 END AS rows_loaded
FROM judged GROUP BY feed, file_id
"""


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid salary lines, even from files with errors, and return quarantined lines with rejection reasons."""
    output_dir = new_scratch_path(spark, "tolerant-load")
    lines = read_table(spark, data_dir, "salary_lines")
    return load_with_quarantine(
        lines, f"{output_dir}/records", f"{output_dir}/quarantine"
    ).rejected


QUARANTINED_LINES_SQL = f"""
SELECT file_id, line_no, line,
       CASE WHEN i IS NULL THEN 'field_count' WHEN f[i] = '' THEN 'missing_value'
            WHEN regexp_full_match(f[i], '[+-]?[0-9]+') THEN 'out_of_range' ELSE 'not_integer' END AS reason,
       ['employee_id', 'department_id', 'salary', 'timpestamp'][i] AS column_name
FROM (
    SELECT *, CASE WHEN len(f) <> 4 THEN NULL WHEN NOT {is_integer_sql("f[1]", "INT")} THEN 1
                   WHEN NOT {is_integer_sql("f[2]", "INT")} THEN 2 WHEN NOT {is_integer_sql("f[3]", "INT")} THEN 3
                   ELSE 4 END AS i
    FROM {VALIDATED_LINES} WHERE line <> '' AND NOT valid)
"""


def resumed_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a salary load after the first of two batches, resume it, and return control totals per file."""
    lines = read_table(spark, data_dir, "salary_lines")
    output_path = new_scratch_path(spark, "resumable-load")
    ResumableLoad(lines, output_path).run(batches=2, stop_after=1)
    resumed_load = ResumableLoad(lines, output_path)
    resumed_load.run()
    return control_totals(resumed_load)


RESUMED_LOAD_TOTALS_SQL = f"""
SELECT file_id, status, count(salary) AS rows_stored, coalesce(sum(salary), 0)::BIGINT AS salary_sum
FROM (
    SELECT file_id, CASE WHEN bool_and(line = '' OR valid) THEN 'loaded' ELSE 'failed' END AS status
    FROM {VALIDATED_LINES} GROUP BY file_id)
LEFT JOIN {LOADED_RECORDS} USING (file_id)
GROUP BY file_id, status
"""
