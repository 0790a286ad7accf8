"""Table schemas, field orders and the business constants of the payment mart.

Every layer has a fixed schema; nothing is inferred from the data.  The DDL strings are the
typed shapes of the STAGING tables, the RAW landing table and the daily mart.
"""

from __future__ import annotations

from decimal import Decimal

# Currency code of the conversion target (the bank's code for USD).
TARGET_CURRENCY = 420
# The only status whose payments count in the mart; compared exactly, case and spaces included.
DONE_STATUS = "done"
# Rate used when a payment has no rate to the target, or the matched rate is NULL.
DEFAULT_RATE = Decimal(1)

# Message kinds carried by the topic, compared exactly.
TRANSACTION_KIND = "TRANSACTION"
CURRENCY_KIND = "CURRENCY"
MESSAGE_KINDS = (TRANSACTION_KIND, CURRENCY_KIND)

# Payment fields in file and payload order; rejects name the first failing one in this order.
TRANSACTION_FIELDS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
)
# Rate fields in file and payload order.
RATE_FIELDS = ("date_update", "currency_code", "currency_code_with", "currency_with_div")
# The twelve payload fields of the message envelope: payment fields, then the rate-only ones.
PAYLOAD_FIELDS = TRANSACTION_FIELDS + ("date_update", "currency_code_with", "currency_with_div")

# Whole-number fields, typed to 64-bit integers.
INTEGER_FIELDS = frozenset(
    {"account_number_from", "account_number_to", "currency_code", "amount", "currency_code_with"}
)
# Maximum length in characters of the bounded text columns of STAGING transactions.
TEXT_LIMITS = {"operation_id": 36, "country": 50, "status": 20, "transaction_type": 30}

TRANSACTIONS_DDL = (
    "operation_id STRING, account_number_from BIGINT, account_number_to BIGINT, "
    "currency_code BIGINT, country STRING, status STRING, transaction_type STRING, "
    "amount BIGINT, transaction_dt TIMESTAMP_NTZ, date_update DATE"
)
CURRENCIES_DDL = (
    "date_update TIMESTAMP_NTZ, currency_code BIGINT, currency_code_with BIGINT, "
    "currency_with_div DECIMAL(18,6)"
)
GLOBAL_METRICS_DDL = (
    "date_update DATE, currency_from BIGINT, amount_total DECIMAL(18,2), cnt_transactions BIGINT, "
    "avg_transactions_per_account DECIMAL(18,4), cnt_accounts_make_transactions BIGINT"
)
RAW_DDL = "id STRING, raw_json STRING, object_type STRING, loaded_at TIMESTAMP"

TRANSACTION_COLUMNS = TRANSACTION_FIELDS + ("date_update",)
CURRENCY_COLUMNS = RATE_FIELDS
GLOBAL_METRICS_COLUMNS = (
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
)
