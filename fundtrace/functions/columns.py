"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they compile into whole-stage code; the one exception is the Unicode
name key, which needs NFKC normalisation and runs as an Arrow-batched
pandas UDF."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The one timestamp text form the feed promises, yyyy/MM/dd HH:mm, with every digit as 0.
EVENT_TIME_FORM = "0000/00/00 00:00"


def parse_event_time(text: Column) -> Column:
    """Read ``yyyy/MM/dd HH:mm`` as a zone-less timestamp.

    Any other form, empty text, null or an impossible date gives null and
    never raises, so one bad row cannot stop a load.  Nearly every job reads the
    time of every transfer, so this compares and casts text instead of matching patterns.
    """
    in_form = F.translate(text, "123456789", "000000000") == EVENT_TIME_FORM
    return F.when(in_form, F.concat(F.translate(text, "/", "-"), F.lit(":00")).try_cast("timestamp_ntz"))


def wall_hour(ts: Column, whole_day: bool = False) -> Column:
    """The start of a zone-less time's hour, or of its day, also zone-less."""
    hour = F.lit(0) if whole_day else F.hour(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), hour, F.lit(0), F.lit(0))


def wall_minutes(ts: Column) -> Column:
    """Minutes since 1970-01-01 00:00 on the wall clock, with no zone shift."""
    return F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def wall_time(minutes: Column) -> Column:
    """The zone-less time of ``wall_minutes``."""
    days, rest = F.floor(minutes / 1440).cast("int"), (minutes % 1440).cast("int")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(days=days, mins=rest)


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock, with no zone shift."""
    return wall_minutes(ts) * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def is_bad_amount(amount: Column) -> Column:
    """True when an amount paid is null, NaN, zero or negative."""
    return amount.isNull() | F.isnan(amount) | (amount <= 0)


def is_cross_currency(paid_currency: Column, received_currency: Column) -> Column:
    """1.0 when the two currencies differ as text, 0.0 when equal, null if either is null."""
    return (paid_currency != received_currency).cast("double")


def amount_ratio(received: Column, paid: Column) -> Column:
    """Received over paid, with no currency conversion."""
    return received / (paid + F.lit(1e-9))


def is_night(hour: Column) -> Column:
    """1.0 for 23:00 to 05:59, 0.0 otherwise, null for a null hour."""
    return (~hour.between(6, 22)).cast("double")


def split_hash(txn_id: Column, seed: int = 42) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<txn_id>').

    Depends only on the id, so a split built on it is the same under any
    partitioning, row order or set of other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), txn_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


# The UDF below runs in Python workers, which may not have this package on
# their path; pickling this module's functions by value ships them with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _name_key(values: pd.Series) -> pd.Series:
    def one(value):
        if value is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", value).split()).lower()

    return values.map(one)


name_key = F.pandas_udf(_name_key, StringType())
name_key.__doc__ = (
    "Comparable owner-name key: NFKC form, trimmed, inner white space "
    "collapsed to one space, lower case; null stays null."
)
