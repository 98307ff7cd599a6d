"""CSV ingestion, validation and export: ``rating_csv``, ``passenger_csv``, ``retail_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import export, latest_ratings, loading, price_report
from tallymill.operators.sales import estimate_median_prices, parse_sales
from tallymill.operators.type_inference import infer_column_types
from tallymill.sources.tables import load_table, table_path
from tallymill.sources.text import read_first_lines, read_lines
from tallymill.workspace import new_workspace_path


def rating_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files and return all valid and quarantined lines with their status."""
    output_path = new_workspace_path(spark, "rating-load")
    load_result = loading.load_ratings(
        spark, table_path(data_dir, "rating_csv"), output_path
    )
    valid_df = load_result.table.withColumn("status", F.lit("ok"))
    return load_result.quarantine.unionByName(valid_df, allowMissingColumns=True)


CHECKED_RATING_LINES_SQL = r"""
    WITH checked AS (
        SELECT file_name, line, CASE
            WHEN regexp_full_match(line, '\d{1,18},\d{1,18},\d+(\.\d+)?,\d{1,18}')
                 AND try_cast(split_part(line, ',', 3) AS DOUBLE) BETWEEN 0.5 AND 5 THEN 'ok'
            WHEN line = 'userId,movieId,rating,timestamp' THEN 'header'
            WHEN len(string_split(line, ',')) <> 4 THEN 'bad_shape'
            ELSE 'bad_value' END AS status,
            if(status = 'ok', string_split(line, ','), NULL) AS field
        FROM rating_csv
    )
    SELECT file_name, line, status, field[1]::BIGINT AS user_id, field[2]::BIGINT AS movie_id,
           field[3]::DOUBLE AS rating, field[4]::BIGINT AS unix_time
    FROM checked
"""


def rating_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each rating file independently."""
    path = table_path(data_dir, "rating_csv")
    return infer_column_types(read_lines(spark, path), read_first_lines(spark, path))


RATING_FILE_TYPES_SQL = r"""
    WITH lines AS (SELECT file_name, line_no, string_split(line, ',') AS fields FROM rating_csv),
    headers AS (
        SELECT file_name, len(fields) AS n_fields, generate_subscripts(fields, 1) AS column_no,
               unnest(fields) AS column_name
        FROM lines WHERE line_no = 1
    ), cells AS (
        SELECT h.file_name, column_no, column_name, fields[column_no] AS cell
        FROM headers h
        LEFT JOIN lines l ON l.file_name = h.file_name AND line_no <> 1 AND len(fields) = n_fields
    )
    SELECT file_name, column_no::INT AS column_no, column_name,
           ['int', 'bigint', 'double', 'string'][coalesce(max(CASE
               WHEN NOT regexp_full_match(cell, '-?\d+(\.\d+)?|NaN') THEN 4
               WHEN NOT regexp_full_match(cell, '-?\d+') OR try_cast(cell AS BIGINT) IS NULL THEN 3
               WHEN try_cast(cell AS INT) IS NULL THEN 2
               ELSE 1 END) FILTER (cell <> ''), 4)] AS inferred_type,
           count(*) FILTER (cell <> '') AS n_values, count(*) FILTER (cell = '') AS n_nulls
    FROM cells GROUP BY file_name, column_no, column_name
"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest rating per user and movie, upsert the CSV ratings and return the table."""
    target_path = new_workspace_path(spark, "latest-ratings")
    latest_ratings.start(spark, table_path(data_dir, "ratings"), target_path)
    return latest_ratings.merge_files(
        spark, table_path(data_dir, "rating_csv"), target_path
    )


LATEST_RATINGS_SQL = f"""
    SELECT * FROM (
        SELECT user_id, movie_id, rating, unix_time FROM ratings
        UNION ALL SELECT user_id, movie_id, rating, unix_time FROM ({CHECKED_RATING_LINES_SQL})
    )
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY unix_time DESC NULLS LAST, rating DESC) = 1
"""


def _load_passengers(spark: SparkSession, data_dir: str) -> loading.LoadResult:
    output_path = new_workspace_path(spark, "passenger-load")
    return loading.load_passengers(
        spark, table_path(data_dir, "passenger_csv"), output_path
    )


def passenger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passenger files, quarantine malformed lines and return the typed table."""
    return _load_passengers(spark, data_dir).table.drop("file_name", "line")


CHECKED_PASSENGER_LINES_SQL = r"""
    WITH cut AS (
        SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
        FROM passenger_csv
    ), unquoted AS (
        SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
        FROM cut
    )
    SELECT file_name, line, f, CASE
        WHEN line = 'PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,'
                    || 'Ticket,Fare,Cabin,Embarked' THEN 'header'
        WHEN len(raw) <> 12 OR array_to_string(raw, ',') <> line THEN 'bad_shape'
        WHEN regexp_full_match(f[1], '\d{1,18}')
             AND [x FOR x IN [f[2], f[3], f[7], f[8]] IF NOT regexp_full_match(x, '\d{1,9}')] = []
             AND [x FOR x IN [f[6], f[10]] IF NOT regexp_full_match(x, '\d+(\.\d+)?')] = []
             THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM unquoted
"""
LOADED_PASSENGERS_SQL = f"""
    SELECT f[1]::BIGINT AS passenger_id, f[2]::INT AS survived, f[3]::INT AS pclass,
           f[4] AS full_name, f[5] AS sex, f[6]::DOUBLE AS age, f[7]::INT AS sibsp,
           f[8]::INT AS parch, f[9] AS ticket, f[10]::DOUBLE AS fare, f[11] AS cabin,
           f[12] AS embarked
    FROM ({CHECKED_PASSENGER_LINES_SQL}) WHERE status = 'ok'
"""


def passenger_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined passenger lines with their source file and reason, to report upstream."""
    return _load_passengers(spark, data_dir).quarantine


QUARANTINED_PASSENGER_LINES_SQL = f"""
    SELECT file_name, line, status FROM ({CHECKED_PASSENGER_LINES_SQL}) WHERE status <> 'ok'
"""


def passenger_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the passenger training set as ``;``-delimited files and read them back."""
    input_path = table_path(data_dir, "passengers_train")
    output_path = new_workspace_path(spark, "passenger-export")
    return export.run(spark, input_path, output_path, sep=";", single_file=False)


EXPORTED_PASSENGERS_SQL = """
    SELECT * REPLACE (nullif(full_name, '') AS full_name, nullif(sex, '') AS sex,
                      nullif(ticket, '') AS ticket, nullif(cabin, '') AS cabin,
                      nullif(embarked, '') AS embarked)
    FROM passengers_train
"""


def product_price_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the total, average and exact median price per product, and return the stored report."""
    output_path = new_workspace_path(spark, "price-report")
    return price_report.run(
        spark, table_path(data_dir, "retail_csv"), output_path
    ).products


PRODUCT_PRICES_SQL = r"""
    WITH fields AS (
        SELECT trim(split_part(line, ',', 2), ' ') AS product,
               trim(split_part(line, ',', 3), ' ') AS amount
        FROM retail_csv WHERE len(string_split(line, ',')) = 3
    ), sales AS (
        SELECT product, rtrim(amount, '$')::DECIMAL(11, 2) AS price
        FROM fields WHERE product <> '' AND regexp_full_match(amount, '-?\d{1,9}(\.\d{1,2})?\$?')
    )
    SELECT product, count(*) AS n_sales, sum(price)::DECIMAL(24, 2) AS total_price,
           sum(price)::DOUBLE / count(*) AS avg_price, median(price::DOUBLE) AS median_price
    FROM sales GROUP BY product
"""


def product_median_price_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median price in a single aggregation, using a bounded-size sketch."""
    return estimate_median_prices(
        parse_sales(load_table(spark, data_dir, "retail_csv"))
    )
