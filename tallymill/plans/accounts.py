"""Column rules and reports over ``account_holders`` and ``bank_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import columns as rules
from tallymill.jobs import account_cleanup
from tallymill.jobs.account_cleanup import (
    BALANCES,
    CONSENTS,
    GENDER_INDEX,
    INTERNAL_PREFIXES,
)
from tallymill.operators import cleaning
from tallymill.operators.transactions import summarise_holder_activity
from tallymill.sources.tables import load_table, table_path
from tallymill.workspace import new_workspace_path

POSITIVE_NAMES = {
    "age": "age_pos",
    "income": "income_pos",
    "checking_balance": "checking_pos",
    "savings_balance": "savings_pos",
    "card_balance": "card_pos",
}
DATE_COLUMNS = ("birth_date", "opened_on", "last_login")
PROFILE_COLUMNS = (
    "first_name",
    "age",
    "birth_date",
    "last_login",
    "income",
    "email_ok",
)
# Maps segment codes to names. R is listed twice; the first match takes precedence.
SEGMENTS = (
    ("R", "retail"),
    ("B", "business"),
    ("P", "private"),
    ("S", "student"),
    ("R", "reserve"),
)

IS_CUSTOMER_SQL = """
    NOT (starts_with(account_ref, 'TEST') OR starts_with(account_ref, 'TMP_')
         OR starts_with(account_ref, 'ZZ.'))
"""
FIRST_DELIVERIES_SQL = """
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at) = 1
"""


def _load_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "account_holders")


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renamed age, income and balance columns with non-positive values set to null."""
    positive_cols = rules.apply_to_pairs(POSITIVE_NAMES.items(), rules.positive_or_null)
    return _load_holders(spark, data_dir).select("user_id", *positive_cols)


POSITIVE_AMOUNTS_SQL = """
    SELECT user_id, if(age <= 0, NULL, age) AS age_pos, if(income <= 0, NULL, income) AS income_pos,
           if(checking_balance <= 0, NULL, checking_balance) AS checking_pos,
           if(savings_balance <= 0, NULL, savings_balance) AS savings_pos,
           if(card_balance <= 0, NULL, card_balance) AS card_pos
    FROM account_holders
"""


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count the non-null values among each holder's six profile fields."""
    return cleaning.compute_completeness(
        _load_holders(spark, data_dir), "user_id", PROFILE_COLUMNS
    )


PRESENCE_FLAGS_SQL = """
    SELECT user_id, if(first_name IS NULL, 0, 1) AS has_first_name,
           if(age IS NULL, 0, 1) AS has_age, if(birth_date IS NULL, 0, 1) AS has_birth_date,
           if(last_login IS NULL, 0, 1) AS has_last_login, if(income IS NULL, 0, 1) AS has_income,
           if(email_ok IS NULL, 0, 1) AS has_email_ok,
           has_first_name + has_age + has_birth_date + has_last_login + has_income + has_email_ok
               AS n_present
    FROM account_holders
"""


def plausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace out-of-range placeholder dates with null in string, date and timestamp columns."""
    column_pairs = [(column, f"{column}_clean") for column in DATE_COLUMNS]
    date_cols = rules.apply_to_pairs(column_pairs, rules.plausible_date)
    return _load_holders(spark, data_dir).select("user_id", *date_cols)


PLAUSIBLE_DATES_SQL = """
    SELECT user_id,
           if(birth_date BETWEEN '1910-01-01' AND '2200-01-01', birth_date, NULL)
               AS birth_date_clean,
           if(opened_on BETWEEN '1910-01-01' AND '2200-01-01', opened_on, NULL) AS opened_on_clean,
           if(last_login BETWEEN '1910-01-01 00:00:00+00' AND '2200-01-01 00:00:00+00',
              last_login, NULL) AS last_login_clean
    FROM account_holders
"""


def code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map segment and gender codes to numbers and labels; unmapped codes become null."""
    return _load_holders(spark, data_dir).select(
        "user_id",
        rules.recode("segment_code", [("B", 1)]).alias("is_business"),
        rules.recode("gender", GENDER_INDEX).alias("gender_index"),
        rules.recode("segment_code", SEGMENTS).alias("segment"),
    )


MAPPED_CODES_SQL = """
    SELECT user_id, CASE segment_code WHEN 'B' THEN 1 END AS is_business,
           CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS gender_index,
           CASE segment_code WHEN 'R' THEN 'retail' WHEN 'B' THEN 'business'
                             WHEN 'P' THEN 'private' WHEN 'S' THEN 'student' END AS segment
    FROM account_holders
"""


def prefix_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts: those with a non-null ``account_ref`` and no internal prefix."""
    is_customer = rules.lacks_prefixes("account_ref", INTERNAL_PREFIXES)
    return (
        _load_holders(spark, data_dir)
        .filter(is_customer)
        .select("user_id", "account_ref")
    )


CUSTOMER_ACCOUNTS_SQL = (
    f"SELECT user_id, account_ref FROM account_holders WHERE {IS_CUSTOMER_SQL}"
)


def consent_all_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each holder's contact consent for all channels and for any channel; null if unknown."""
    return _load_holders(spark, data_dir).select(
        "user_id",
        rules.all_true(CONSENTS).alias("all_ok"),
        rules.any_true(CONSENTS).alias("any_ok"),
    )


CONSENT_FLAGS_SQL = """
    SELECT user_id, email_ok AND sms_ok AND phone_ok AS all_ok,
           email_ok OR sms_ok OR phone_ok AS any_ok
    FROM account_holders
"""


def balance_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each holder's three balances; the total is null if any balance is null."""
    return _load_holders(spark, data_dir).select(
        "user_id", rules.total(BALANCES).alias("total_balance")
    )


BALANCE_TOTALS_SQL = """
    SELECT user_id, checking_balance + savings_balance + card_balance AS total_balance
    FROM account_holders
"""


def account_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all account cleaning rules, write the cleaned table and read it back."""
    output_path = new_workspace_path(spark, "clean-accounts")
    return account_cleanup.run(
        spark, table_path(data_dir, "account_holders"), output_path
    )


CLEAN_ACCOUNTS_SQL = f"""
    SELECT user_id AS holder_id, age_pos AS age, income_pos AS income,
           if(income_pos IS NULL, 0, 1) AS has_income, opened_on_clean AS opened_on,
           last_login_clean AS last_login, gender_index, total_balance, any_ok AS reachable
    FROM ({CUSTOMER_ACCOUNTS_SQL})
    JOIN ({POSITIVE_AMOUNTS_SQL}) USING (user_id) JOIN ({PLAUSIBLE_DATES_SQL}) USING (user_id)
    JOIN ({MAPPED_CODES_SQL}) USING (user_id) JOIN ({BALANCE_TOTALS_SQL}) USING (user_id)
    JOIN ({CONSENT_FLAGS_SQL}) USING (user_id)
"""


def cleanup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that the numeric and date rules would reject."""
    return cleaning.report_cleaning_losses(
        _load_holders(spark, data_dir), list(POSITIVE_NAMES), DATE_COLUMNS
    )


CLEANUP_LOSSES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{rule}' AS rule_name,
           count(*) FILTER ({column} IS NULL) AS n_null,
           count({column}) FILTER ({cleaned_col} IS NULL) AS n_rejected, count({cleaned_col}) AS n_kept
    FROM account_holders JOIN ({cleaned_sql}) USING (user_id)
    """
    for rule, cleaned_sql, column_mapping in (
        ("positive", POSITIVE_AMOUNTS_SQL, POSITIVE_NAMES),
        (
            "date_range",
            PLAUSIBLE_DATES_SQL,
            {name: f"{name}_clean" for name in DATE_COLUMNS},
        ),
    )
    for column, cleaned_col in column_mapping.items()
)


def average_age_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holder count, valid (positive) age count and mean valid age per first name."""
    valid_age = rules.positive_or_null("age")
    return (
        _load_holders(spark, data_dir)
        .groupBy("first_name")
        .agg(
            F.count("*").alias("n_people"),
            F.count(valid_age).alias("n_known_ages"),
            F.avg(valid_age).alias("avg_age"),
        )
    )


AVERAGE_AGES_SQL = """
    SELECT first_name, count(*) AS n_people, count(*) FILTER (age > 0) AS n_known_ages,
           avg(age) FILTER (age > 0) AS avg_age
    FROM account_holders GROUP BY first_name
"""


def account_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise deduplicated transactions per customer: count, net amount and latest timestamp."""
    deliveries_df = load_table(spark, data_dir, "bank_transactions")
    return summarise_holder_activity(prefix_exclusion(spark, data_dir), deliveries_df)


ACCOUNT_ACTIVITY_SQL = f"""
    SELECT user_id, count(txn_id) AS n_transactions,
           coalesce(sum(amount_cents), 0)::BIGINT AS net_cents, max(txn_time) AS last_txn_time
    FROM ({CUSTOMER_ACCOUNTS_SQL}) LEFT JOIN ({FIRST_DELIVERIES_SQL}) USING (user_id)
    GROUP BY user_id
"""
