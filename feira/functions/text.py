"""Text cleansing: Unicode trim, blank to NULL, case, default labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white space characters (Java's and Python's white space set): tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  Spark's one-argument trim removes only ASCII
# spaces; trimming this character set keeps the work a plain scan instead of a regex.
UNICODE_SPACES = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.trim(_col(c), F.lit(UNICODE_SPACES))


def clean_text(c: Column | str, case: str | None = None) -> Column:
    """Trim Unicode white space, turn a blank result into NULL and optionally fold case."""
    out = F.nullif(utrim(c), F.lit(""))
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    return out


def fill_label(c: Column | str, label: str) -> Column:
    """Replace NULL with a placeholder label such as 'sem_categoria'."""
    return F.coalesce(_col(c), F.lit(label))
