"""Value formats, normalizations and time helpers used across the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.zones import COUNTRY_ALIASES, STANDARD_COUNTRIES

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


# ---------------------------------------------------------------- time (UTC)
def utc_timestamp(text: str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' UTC wall-clock text as a timestamp literal, in any session zone."""
    instant = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    micros = (instant - epoch) // datetime.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "MM")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS))


def utc_at(date: Column, hour: int) -> Column:
    """Timestamp of ``hour``:00 UTC on a date."""
    return F.timestamp_micros(
        F.unix_date(date).cast("long") * F.lit(_DAY_MICROS) + F.lit(hour * _HOUR_MICROS)
    )


def next_run_date(ts: Column, hour: int) -> Column:
    """Date of the first daily run at ``hour``:00 UTC at or after a timestamp."""
    shifted = F.unix_micros(ts) - F.lit(hour * _HOUR_MICROS)
    return F.date_from_unix_date(F.ceil(shifted / F.lit(_DAY_MICROS)).cast("int"))


# ---------------------------------------------------------------- keys
def first_folder(key: Column) -> Column:
    """First folder of an object key, or '' for a key without one."""
    return F.when(F.instr(key, "/") > 0, F.substring_index(key, "/", 1)).otherwise(F.lit(""))


def parent_folder(key: Column) -> Column:
    """Key up to and including its last '/', or '' for a key without one."""
    return F.regexp_extract(key, r"^(.*/)", 1)


def file_name(key: Column) -> Column:
    """Last path element of an object key."""
    return F.regexp_extract(key, r"([^/]*)$", 1)


def is_csv_key(key: Column) -> Column:
    """A key ending in '.csv' whose file name starts with neither '_' nor '.'."""
    name = file_name(key)
    return key.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


# ---------------------------------------------------------------- strict formats
def is_strict_bigint(v: Column) -> Column:
    """Optional minus and digits, no leading zero except '0', fits 64 bits."""
    return v.rlike(r"^-?(0|[1-9][0-9]*)$") & v.try_cast("bigint").isNotNull()


def is_strict_double(v: Column) -> Column:
    """Decimal or exponent notation with an optional minus sign."""
    return v.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$") & v.try_cast("double").isNotNull()


def strict_date(v: Column) -> Column:
    """Date of a valid calendar yyyy-MM-dd text, else null."""
    return F.when(
        v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd")
    )


def is_strict_boolean(v: Column) -> Column:
    """'true' or 'false' in any case."""
    return F.lower(v).isin("true", "false")


def strict_boolean(v: Column) -> Column:
    """Boolean of 'true' or 'false' in any case, else null."""
    lv = F.lower(v)
    return F.when(lv == "true", F.lit(True)).when(lv == "false", F.lit(False))


def digits_id(v: Column) -> Column:
    """Customer id as bigint: trimmed, optional sign and digits, leading zeros allowed."""
    t = F.trim(v)
    return F.when(t.rlike(r"^[-+]?[0-9]+$"), t.try_cast("bigint"))


# ---------------------------------------------------------------- normalizations
def standard_country(v: Column) -> Column:
    """One of the ten standard country names for a raw spelling, else null."""
    key = F.lower(F.trim(v))
    out = F.lit(None).cast("string")
    for name in STANDARD_COUNTRIES:
        out = F.when(key == name.lower(), F.lit(name)).otherwise(out)
    for alias, name in COUNTRY_ALIASES.items():
        out = F.when(key == alias, F.lit(name)).otherwise(out)
    return out


def email_domain(email: Column) -> Column:
    """Text after the last '@', trimmed and lower-cased; null when absent or empty."""
    dom = F.lower(F.trim(F.substring_index(email, "@", -1)))
    return F.when(F.instr(email, "@") > 0, F.nullif(dom, F.lit("")))


def email_key(email: Column) -> Column:
    """Trimmed lower-case address when it holds exactly one '@', else null."""
    e = F.lower(F.trim(email))
    return F.when(F.size(F.split(e, "@", -1)) == 2, e)


def phone_key(phone: Column) -> Column:
    """Last ten digits of a phone, after dropping an 'x' extension; null if fewer."""
    base = F.regexp_replace(F.lower(phone), r"x.*$", "")
    digits = F.regexp_replace(base, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def char_length(v: Column) -> Column:
    """Length in Unicode characters (code points)."""
    return F.char_length(v)
