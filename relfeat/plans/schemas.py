"""Declared schemas of the credit tables, as Spark DDL strings.

Readers of raw files (CSV ingest, streams) apply these instead of inferring,
so every batch and every file gets the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and types of each source table, in file order.
TABLE_SCHEMAS = {
    "application_train": "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, OWN_CAR_AGE double, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING bigint, WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, ORGANIZATION_TYPE string, EXT_SCORE_1 double, EXT_SCORE_2 double, EXT_SCORE_3 double, CNT_CONTACTS_30DPD double, DAYS_PHONE_CHANGE double, FLAG_ID_DOCUMENT bigint, CNT_BUREAU_QUERIES_YEAR double",
    "application_test": "SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, OWN_CAR_AGE double, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING bigint, WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, ORGANIZATION_TYPE string, EXT_SCORE_1 double, EXT_SCORE_2 double, EXT_SCORE_3 double, CNT_CONTACTS_30DPD double, DAYS_PHONE_CHANGE double, FLAG_ID_DOCUMENT bigint, CNT_BUREAU_QUERIES_YEAR double",
    "sample_submission": "SK_ID_CURR bigint, TARGET double",
    "bureau": "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, AMT_ANNUITY double",
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    "previous_application": "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, FLAG_LAST_APPL_PER_CONTRACT string, NAME_CASH_LOAN_PURPOSE string, NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, NAME_PAYMENT_TYPE string, CODE_REJECT_REASON string, NAME_TYPE_SUITE string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string, NAME_PORTFOLIO string, NAME_PRODUCT_TYPE string, CHANNEL_TYPE string, SELLER_AREA bigint, NAME_SELLER_INDUSTRY string, CNT_PAYMENT double, NAME_YIELD_GROUP string, PRODUCT_COMBINATION string, DAYS_FIRST_DUE double, DAYS_TERMINATION double, FLAG_INSURED double",
    "pos_cash_balance": "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint",
    "credit_card_balance": "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL bigint, AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_POS_CURRENT double, AMT_MIN_PAYMENT_DUE double, AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, AMT_RECEIVABLE_PRINCIPAL double, AMT_RECEIVABLE double, AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT bigint, CNT_INSTALMENTS_PAID double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint",
    "installments_payments": "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double",
    "column_descriptions": "DESC_ID bigint, TABLE_NAME string, COLUMN_NAME string, DESCRIPTION string, SPECIAL string",
}


def columns_of(table: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a declared schema."""
    return [tuple(part.strip().split(" ", 1)) for part in TABLE_SCHEMAS[table].split(",")]


def struct_of(table: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_SCHEMAS[table])
