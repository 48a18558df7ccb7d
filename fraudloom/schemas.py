"""Schema definitions for the warehouse, master data and inbox tables.

Timestamps are timezone-naive, so dates and intervals never depend on the session time zone.
Business keys are strings to preserve leading zeros.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION_SCHEMA = schema(
    trans_id=TEXT,
    trans_date=TIMESTAMP,
    card_num=TEXT,
    oper_type=TEXT,
    amt=MONEY,
    oper_result=TEXT,
    terminal=TEXT,
)
TERMINAL_SCHEMA = schema(
    terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
)
BLACKLIST_ENTRY_SCHEMA = schema(passport_num=TEXT, entry_dt=DATE)
FRAUD_EVENT_SCHEMA = schema(
    event_dt=TIMESTAMP, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT
)
FEED_FILE_SCHEMA = schema(file_id=LONG, file_name=TEXT, delivered_at=TIMESTAMP)

# In fact tables, `file_id` identifies the source file. It is null for historical rows loaded by a legacy system.
WAREHOUSE_TABLES = {
    "stg_transactions": schema(TRANSACTION_SCHEMA, file_id=LONG),
    "stg_terminals": schema(TERMINAL_SCHEMA, file_id=LONG),
    "stg_passport_blacklist": schema(BLACKLIST_ENTRY_SCHEMA, file_id=LONG),
    "fact_transactions": schema(TRANSACTION_SCHEMA, load_dt=TIMESTAMP, file_id=LONG),
    "fact_blacklist": schema(BLACKLIST_ENTRY_SCHEMA, load_dt=TIMESTAMP, file_id=LONG),
    "dim_terminals": schema(TERMINAL_SCHEMA, create_dt=TIMESTAMP, update_dt=TIMESTAMP),
    "rep_fraud": schema(FRAUD_EVENT_SCHEMA, report_dt=TIMESTAMP),
    "meta_load": schema(entity_name=TEXT, last_processed_dt=TIMESTAMP),
    "meta_files": schema(
        FEED_FILE_SCHEMA, kind=TEXT, file_dt=DATE, run_dt=TIMESTAMP, run_position=LONG
    ),
    "meta_failures": schema(
        file_id=LONG, file_name=TEXT, reason=TEXT, row_count=LONG, run_dt=TIMESTAMP
    ),
    "quarantine": schema(
        file_id=LONG,
        file_name=TEXT,
        kind=TEXT,
        reason=TEXT,
        record=TEXT,
        run_dt=TIMESTAMP,
    ),
}

INPUT_TABLES = {
    "fact_transactions": schema(TRANSACTION_SCHEMA, load_dt=TIMESTAMP),
    "fact_blacklist": schema(BLACKLIST_ENTRY_SCHEMA, load_dt=TIMESTAMP),
    "dim_terminals": WAREHOUSE_TABLES["dim_terminals"],
    "bank_clients": schema(
        client_id=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        patronymic=TEXT,
        passport_num=TEXT,
        passport_valid_to=DATE,
        phone=TEXT,
    ),
    "bank_accounts": schema(account_num=TEXT, valid_to=DATE, client=TEXT),
    "bank_cards": schema(card_num=TEXT, account_num=TEXT),
    "feed_files": FEED_FILE_SCHEMA,
    "feed_transactions": schema(
        transaction_id=TEXT,
        transaction_date=TEXT,
        amount=TEXT,
        card_num=TEXT,
        oper_type=TEXT,
        oper_result=TEXT,
        terminal=TEXT,
        file_id=LONG,
    ),
    "feed_terminals": schema(TERMINAL_SCHEMA, file_id=LONG),
    "feed_blacklist": schema(passport=TEXT, entry_date=TEXT, file_id=LONG),
    "branch_files": schema(file_path=TEXT, modified_at=TIMESTAMP, file_bytes=BYTES),
    "review_labels": schema(trans_id=TEXT, is_fraud=BOOLEAN),
}
INPUT_TABLES |= {
    f"export_{name}": schema(schema(row_id=LONG), INPUT_TABLES[f"bank_{name}"])
    for name in ("clients", "accounts", "cards")
}

PRIMARY_KEYS = {
    "fact_transactions": ["trans_id"],
    "fact_blacklist": ["passport_num", "entry_dt"],
    "dim_terminals": ["terminal_id"],
    "bank_clients": ["client_id"],
    "bank_accounts": ["account_num"],
    "bank_cards": ["card_num"],
}
