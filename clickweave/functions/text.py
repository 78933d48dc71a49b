"""Text handling with the exact rules of the line-oriented jobs.

Lines are split at single spaces the way ``String.split(" ")`` does it on the
JVM: empty tokens between spaces are kept, trailing empty tokens are dropped,
an empty line gives one empty token and a line of only spaces gives none.
Spark's ``split`` keeps trailing empties, so they are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020, the set a JVM String.trim() removes.
_CONTROL_OR_SPACE = "[\\x{0000}-\\x{0020}]"


def space_tokens(line: Column) -> Column:
    """Array of tokens of ``line`` split at every U+0020 (see module docs)."""
    stripped = F.regexp_replace(line, " +\\z", "")
    return (F.when(line.isNull(), F.lit(None))
            .when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def control_trim(s: Column) -> Column:
    """Remove every character up to U+0020 from both ends, nothing else."""
    return F.regexp_replace(s, f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z", "")


def utf8_text(b: Column) -> Column:
    """Decode UTF-8 bytes; each ill-formed sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(b.cast("string"))


def or_null_text(c: Column) -> Column:
    """The value as text, or the word ``null`` when it is null."""
    return F.coalesce(c.cast("string"), F.lit("null"))
