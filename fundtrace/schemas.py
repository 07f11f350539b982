"""Declared schemas.  Nothing is inferred: inference turns bank code '010'
into the number 10 and account numbers such as '80001E10' into doubles."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Transfer columns in feed order, as the CSV files and the attempt listing hold them.
FEED_TEXT_COLUMNS = [
    "ts_text",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
]

FEED_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("ts_text", StringType()),
        StructField("from_bank", StringType()),
        StructField("from_account", StringType()),
        StructField("to_bank", StringType()),
        StructField("to_account", StringType()),
        StructField("amount_received", DoubleType()),
        StructField("receiving_currency", StringType()),
        StructField("amount_paid", DoubleType()),
        StructField("payment_currency", StringType()),
        StructField("payment_format", StringType()),
        StructField("is_laundering", IntegerType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

# The eleven positional CSV columns, typed as the loader declares them.
CSV_SCHEMA = StructType([f for f in FEED_SCHEMA.fields if f.name in FEED_TEXT_COLUMNS])

CLEAN_COLUMNS = [
    "txn_id",
    "ts",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
]

ACCOUNT_SCHEMA = StructType(
    [
        StructField("account_number", StringType()),
        StructField("bank_id", StringType()),
        StructField("bank_name", StringType()),
        StructField("entity_id", StringType()),
        StructField("entity_name", StringType()),
    ]
)

PATTERN_LINE_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("line", StringType())]
)

# The 14 model features, in the order the model's vector holds them.
FEATURE_COLUMNS = [
    "amount_paid",
    "amount_received",
    "amount_ratio",
    "is_cross_currency",
    "is_night",
    "payment_format_idx",
    "from_tx_count",
    "from_tx_avg_amt",
    "from_tx_max_amt",
    "from_unique_destinations",
    "to_tx_count",
    "to_tx_avg_amt",
    "to_unique_sources",
    "from_currency_diversity",
]

# Graph-structure features appended to the 14 when a model uses the graph.
GRAPH_FEATURE_COLUMNS = [
    "from_out_degree",
    "from_in_degree",
    "to_out_degree",
    "to_in_degree",
    "from_in_cycle",
    "to_in_cycle",
    "from_fan_out",
    "to_fan_in",
]
