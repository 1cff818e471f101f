"""Queries that profile raw text without loading it: lines, fields, field counts, type conversions and a dry run."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.operators.lines import explode_fields, explode_lines, skip_blank_lines
from peakpay.plans import feeds, ingest
from peakpay.queries.shared import FIELDS, VALIDATED_LINES, is_integer_sql, read_table


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each upload into numbered lines on CRLF, CR or LF, and drop the empty lines."""
    return skip_blank_lines(
        explode_lines(read_table(spark, data_dir, "salary_uploads"), "file_text")
    )


UPLOAD_LINES_SQL = r"""
SELECT * FROM (
    SELECT upload_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT upload_id, string_split_regex(file_text, '\r\n|\r|\n') AS lines FROM salary_uploads))
WHERE line <> ''
"""


def non_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary lines that a load must validate, dropping only zero-length lines."""
    return skip_blank_lines(read_table(spark, data_dir, "salary_lines"))


NON_BLANK_LINES_SQL = (
    "SELECT file_id, line_no, line FROM salary_lines WHERE length(line) > 0"
)


def feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode feed lines into one row per field with its position, converting empty fields to null."""
    return explode_fields(
        read_table(spark, data_dir, "feed_lines", ["file_id", "line_no", "line"])
    )


FEED_FIELDS_SQL = f"""
SELECT file_id, line_no, field_no::INT AS field_no, nullif(field_text, '') AS field_text FROM (
    SELECT file_id, line_no, generate_subscripts(f, 1) AS field_no, unnest(f) AS field_text
    FROM (SELECT *, {FIELDS} AS f FROM feed_lines))
"""


def field_count_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines with too few or too many fields, each with an error message."""
    lines_df = read_table(spark, data_dir, "feed_lines")
    schemas_df = read_table(spark, data_dir, "feed_schemas")
    return feeds.field_count_errors(lines_df, schemas_df)


FIELD_COUNT_ERRORS_SQL = f"""
SELECT file_id, line_no, feed, len(field_list)::INT AS expected_fields, len(f)::INT AS found_fields,
       concat('Expected ', len(field_list), ' fields (',
              array_to_string([field.field_name FOR field IN field_list], ', '),
              ') but found ', len(f), ': [', list_aggregate(f, 'string_agg', ', '), ']') AS message
FROM (SELECT *, {FIELDS} AS f FROM feed_lines WHERE line <> '') JOIN feed_schemas USING (feed)
WHERE len(f) <> len(field_list)
"""


def conversion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and successful and failed type conversions for each declared column of each feed."""
    lines_df = read_table(spark, data_dir, "feed_lines")
    schemas_df = read_table(spark, data_dir, "feed_schemas")
    return feeds.conversion_profile(lines_df, schemas_df)


FLOATING_SYNTAX = (
    r"'[\x00-\x20]*[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    r"|0[xX]([[:xdigit:]]+\.?[[:xdigit:]]*|\.[[:xdigit:]]+)[pP][+-]?\d+)[fFdD]?)[\x00-\x20]*'"
)

CONVERSION_PROFILE_SQL = f"""
WITH declared AS (
    SELECT feed, len(field_list) AS width, generate_subscripts(field_list, 1) AS field_no,
           unnest(field_list, recursive := true)
    FROM feed_schemas),
lines AS (SELECT feed, f, len(f) AS width FROM (SELECT feed, {FIELDS} AS f FROM feed_lines WHERE line <> '')),
fields AS (SELECT declared.*, f[field_no] AS x FROM declared LEFT JOIN lines USING (feed, width)),
judged AS (
    SELECT *, CASE WHEN field_type = 'int' THEN {is_integer_sql("x", "INT")}
                   WHEN field_type = 'long' THEN {is_integer_sql("x", "BIGINT")}
                   WHEN field_type IN ('float', 'double') THEN regexp_full_match(x, {FLOATING_SYNTAX})
                   ELSE field_type IN ('boolean', 'string', 'bytes') END AS good
    FROM fields)
SELECT feed, field_no::INT AS field_no, field_name,
       count(*) FILTER (x = '') AS null_values,
       count(*) FILTER (x <> '' AND good) AS good_values,
       count(*) FILTER (x <> '' AND NOT good) AS bad_values,
       CASE WHEN field_type = 'boolean' THEN count(*) FILTER (lower(x) = 'true') END AS true_values
FROM judged GROUP BY feed, field_no, field_name, field_type
"""


def salary_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each salary file would pass the strict load, and its first invalid line."""
    return ingest.file_report(read_table(spark, data_dir, "salary_lines"))


SALARY_FILE_REPORT_SQL = f"""
SELECT file_id, count(*) FILTER (line = '') AS blank_lines, count(*) FILTER (valid) AS valid_lines,
       count(*) FILTER (line <> '' AND NOT valid) AS invalid_lines,
       min(line_no) FILTER (line <> '' AND NOT valid) AS first_invalid_line,
       bool_and(line = '' OR valid) AS loadable
FROM {VALIDATED_LINES} GROUP BY file_id
"""
