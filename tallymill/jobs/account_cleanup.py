"""Clean a bank's customer extract using a set of column rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.cleaning import CleaningRules, clean
from tallymill.sources.tables import write_table

# Account references with these prefixes are internal bank accounts, not customer accounts.
INTERNAL_PREFIXES = ("TEST", "TMP_", "ZZ.")
BALANCES = ("checking_balance", "savings_balance", "card_balance")
CONSENTS = ("email_ok", "sms_ok", "phone_ok")
GENDER_INDEX = (("F", 0), ("M", 1))

ACCOUNT_RULES = CleaningRules(
    exclude_prefixes={"account_ref": INTERNAL_PREFIXES},
    positive=["age", "income"],
    dates=["opened_on", "last_login"],
    presence=[("income", "has_income")],
    recodings={"gender_index": ("gender", GENDER_INDEX)},
    totals={"total_balance": BALANCES},
    any_flags={"reachable": CONSENTS},
    renames=[("user_id", "holder_id")],
    output=[
        "holder_id",
        "age",
        "income",
        "has_income",
        "opened_on",
        "last_login",
        "gender_index",
        "total_balance",
        "reachable",
    ],
)


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: CleaningRules = ACCOUNT_RULES,
) -> DataFrame:
    """Apply cleaning rules to a Parquet extract and write the result, overwriting existing output.

    On the command line, pass custom ``rules`` as JSON, such as ``{"positive": ["age"]}``.
    """
    return write_table(
        clean(spark.read.parquet(input_path), rules), output_path, replace=True
    )
