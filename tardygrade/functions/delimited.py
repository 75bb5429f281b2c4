"""Column expressions that split a delimited line and cast its fields.

Spark's CSV reader binds columns by position and silently repairs malformed quoting. Column order
varies between these files and every parse error must be reported, so lines are split with Spark's
regular expressions instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)

# Field values that are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Patterns a field must match before it is cast. Spark's own casts also accept padding, suffixes
# and partial dates.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


@dataclass(frozen=True)
class Dialect:
    """CSV dialect with a single-character separator and optional double-quoted fields.

    Attributes:
        lenient: Whether a record with malformed quoting is split at every separator.
        date_format: Datetime pattern for dates, if they are not plain ``yyyy-MM-dd``.
        also_missing: Tokens to read as null in addition to ``MISSING_TOKENS``.
    """

    separator: str
    quoting: bool
    lenient: bool = False
    date_format: str | None = None
    also_missing: tuple[str, ...] = ()

    def split(self, line: Column) -> Column:
        """Return the unquoted fields of a line, or null if its quoting is malformed."""
        if not self.quoting:
            return self._split_everywhere(line)
        separator = re.escape(self.separator)
        # Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
        field = f'("(?:[^"]++|"")*+"|(?!")[^{separator}]*+){separator}'
        terminated_line = concat(line, lit(self.separator))
        fields = transform(regexp_extract_all(terminated_line, lit(field), 1), _unquote)
        return when(~line.contains('"'), self._split_everywhere(line)).when(
            terminated_line.rlike(rf"\A(?:{field})++\z"), fields
        )

    def names(self, header: Column) -> Column:
        """Return the column names in a header, treating malformed quotes as literal characters."""
        return coalesce(self.split(header), self._split_everywhere(header))

    def values(self, record: Column) -> Column:
        """Like ``split``, but replace missing-value tokens with null."""
        fields = self.names(record) if self.lenient else self.split(record)
        missing_tokens = (*MISSING_TOKENS, *self.also_missing)
        return transform(
            fields, lambda field: when(~field.isin(*missing_tokens), field)
        )

    def date(self, field: Column) -> Column:
        """Parse a date, or a timestamp_ntz if the format includes hours; null if invalid."""
        if self.date_format is None:
            return parse(field, "date")
        # Parse as UTC so DST in the session time zone cannot shift or invalidate a time.
        utc_ts = try_to_timestamp(
            concat(field, lit("|Z")), lit(f"{self.date_format}|X")
        )
        since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(utc_ts)
        ntz_ts = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
        has_hours = re.search("[HhKk]", re.sub("'[^']*'", "", self.date_format))
        return ntz_ts if has_hours else ntz_ts.cast("date")

    def typed(self, field: Column, data_type: str) -> Column:
        """Cast a field that is known to be a valid ``data_type``."""
        has_date_format = data_type == "date" and self.date_format
        return self.date(field) if has_date_format else field.try_cast(data_type)

    def _split_everywhere(self, line: Column) -> Column:
        return F.split(line, re.escape(self.separator), -1)


def parse(field: Column, data_type: str) -> Column:
    """Parse a field as ``bigint``, ``double``, ``date`` or ``string``; null if invalid."""
    if data_type == "string":
        return field
    return when(field.rlike(_TYPE_PATTERNS[data_type]), field.try_cast(data_type))


def get_field_by_name(names: Column | str, fields: Column | str, name: str) -> Column:
    """Return the field for the first header column called ``name``, or null if there is none."""
    return get(fields, (array_position(names, name) - 1).cast("int"))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
