"""Schemas for all input tables. Explicit schemas avoid an inference scan and are required for streaming reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgermill.functions.columns import nan_as_null
from ledgermill.functions.dates import as_timestamp

_TEXT = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_INSTANT = TimestampType()


def _schema(*fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


PAYMENT_SCHEMA = _schema(
    transaction_hash=_TEXT,
    from_address=_TEXT,
    to_address=_TEXT,
    chain=_TEXT,
    token_symbol=_TEXT,
    amount_usd=_DOUBLE,
    gas_fee_usd=_DOUBLE,
    tx_type=_TEXT,
    status=_TEXT,
    timestamp=_INSTANT,
)
"""Payment fields common to all sources."""

TRANSACTION_SCHEMA = _schema(*PAYMENT_SCHEMA, year=_INT, month=_INT, day=_INT)
"""Canonical schema for stored transactions."""

TABLE_SCHEMAS = {
    "chain_transactions": _schema(
        *TRANSACTION_SCHEMA, ingested_at=_INSTANT, memo=_TEXT
    ),
    "txn_updates": _schema(
        *PAYMENT_SCHEMA, update_id=_LONG, updated_at=_INSTANT, removed=_BOOLEAN
    ),
    "txn_feed": _schema(
        line_id=_LONG, gateway=_TEXT, received_at=_INSTANT, payload=_TEXT
    ),
    "offchain_payouts": _schema(
        payout_id=_LONG, provider=_TEXT, payer=_TEXT, gross_usd=_DOUBLE, paid_at=_TEXT
    ),
    "ab_experiments": _schema(
        experiment=_TEXT,
        metric_type=_TEXT,
        alpha=_DOUBLE,
        power=_DOUBLE,
        two_tailed=_BOOLEAN,
        baseline_rate=_DOUBLE,
        mde_absolute=_DOUBLE,
        treatment_share=_DOUBLE,
        started_at=_INSTANT,
        ended_at=_INSTANT,
    ),
    "ab_observations": _schema(
        observation_id=_LONG,
        experiment=_TEXT,
        arm=_TEXT,
        value=_DOUBLE,
        segment=_TEXT,
        observed_at=_INSTANT,
    ),
    "ab_looks": _schema(
        experiment=_TEXT,
        observation=_INT,
        conv_control=_LONG,
        n_control=_LONG,
        conv_treatment=_LONG,
        n_treatment=_LONG,
    ),
    "ab_assignments": _schema(
        experiment=_TEXT, from_address=_TEXT, arm=_TEXT, assigned_at=_INSTANT
    ),
    "report_requests": _schema(
        request_id=_LONG,
        title=_TEXT,
        author=_TEXT,
        chain=_TEXT,
        current_start=_DATE,
        current_end=_DATE,
        prior_start=_DATE,
        prior_end=_DATE,
    ),
    "address_reviews": _schema(
        review_id=_LONG, address=_TEXT, reviewed_at=_INSTANT, outcome=_TEXT
    ),
}


def conform_to_schema(
    df: DataFrame, schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, preserving all rows.

    Extra columns are dropped and missing ones are filled with null. NaN and values that cannot be cast become null.
    """

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None).cast(field.dataType)
        if field.dataType == _INSTANT:
            return as_timestamp(df, field.name)
        value = col(field.name).try_cast(field.dataType)
        return nan_as_null(value) if field.dataType == _DOUBLE else value

    return df.select(*(cast_field(field).alias(field.name) for field in schema))
