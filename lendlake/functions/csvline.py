"""Splitting one CSV text line into fields, JVM-side.

Fields are separated by commas outside double quotes; a quoted field may hold
commas, and a doubled quote inside it stands for one quote.  Lines without a
quote take the cheap ``split`` path; only quoted lines use the regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: either a quoted run (doubled quotes allowed inside) or anything up
# to the next comma.  The look-behind anchors each field at the line start or
# just after a separating comma.  Possessive repeats never backtrack, so a long
# field costs no stack.
FIELD_PATTERN = r'(?<=^|,)(?:"(?:[^"]++|"")*+"|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """array<string> of the line's fields, quotes removed."""
    quoted = F.transform(F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 0), _unquote)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))
