"""Reading dirty text as typed values.

Three price readings exist side by side because the sources disagree on notation:

* ``strip_amount`` keeps digits and points (API order prices);
* ``parse_locale_amount`` treats a trailing comma and two digits as a decimal comma
  (catalogue list prices), otherwise strips like ``strip_amount``;
* ``extract_price`` takes the first price-looking token out of free page text.

All of them drop a minus sign and read some notations in surprising ways (``'12,50 BRL'`` is
1250 for the first two); that is intended and pinned by tests.  Nothing here raises on bad
input: unreadable text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.text import _col, utrim

DECIMAL = "decimal(38,9)"

# Date optionally followed by 'T' or one space and a time with an optional fraction.
_TS = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?\z"
_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"

# A price token in page text: 1 to 3 digits, optional thousands groups, 2 decimals.
PRICE_PATTERN = r"\d{1,3}(?:[.,]\d{3})*[.,]\d{2}"

# Stock keywords, tested on lower-cased text.  Out-of-stock words go first because
# 'indispon' contains 'dispon'.
OUT_OF_STOCK_WORDS = ("indispon", "esgotad", "sem estoque")
IN_STOCK_WORDS = ("em estoque", "dispon")

# Spellings of the catalogue's active flag, after trim and lower case.
TRUE_WORDS = ("1", "s", "sim", "true")
FALSE_WORDS = ("0", "n", "nao", "não", "false")


def parse_utc_timestamp(c: Column | str) -> Column:
    """UTC timestamp from 'YYYY-MM-DD[( |T)HH:MM:SS[.f]]' after trimming; NULL otherwise.

    A bare date is midnight.  Impossible dates or times give NULL; fractions beyond
    microseconds are truncated.  One regex guards the shape; the parse itself is Spark's
    strict datetime parser in the session zone (UTC).
    """
    t = utrim(c)
    norm = F.substring(F.translate(t, "T", " "), 1, 26)
    ts = F.coalesce(F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
                    F.try_to_timestamp(norm, F.lit("yyyy-MM-dd")))
    return F.when(t.rlike(_TS), ts)


def parse_utc_date(c: Column | str) -> Column:
    """Calendar date from text that is exactly 'YYYY-MM-DD' after trimming; NULL otherwise."""
    t = utrim(c)
    d = F.try_to_date(t, "yyyy-MM-dd")
    return F.when(t.rlike(_DATE), d)


def strip_amount(c: Column | str) -> Column:
    """Delete every character but digits and points, then read as decimal(38,9)."""
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast(DECIMAL)


def parse_locale_amount(c: Column | str) -> Column:
    """Text ending in a comma and two digits uses the comma as decimal point.

    Such text keeps only digits and commas, commas becoming points; anything else is read
    by ``strip_amount``.  So 'R$ 1.234,56' is 1234.56 and '12,50 BRL' is 1250.
    """
    c = _col(c)
    comma = F.translate(F.regexp_replace(c, r"[^0-9,]", ""), ",", ".").try_cast(DECIMAL)
    return F.when(c.rlike(r",\d{2}\z"), comma).otherwise(strip_amount(c))


def _price_token(c: Column | str) -> Column:
    token = F.regexp_extract(_col(c), PRICE_PATTERN, 0)
    has_dot, has_comma = token.contains("."), token.contains(",")
    normalized = (
        F.when(has_dot & has_comma, F.translate(F.translate(token, ".", ""), ",", "."))
        .when(has_comma, F.translate(token, ",", "."))
        .otherwise(token)
    )
    return F.when(token != "", normalized)


def extract_price(c: Column | str) -> Column:
    """First price token in free text, as a double.

    With both separators present the dots are dropped and the comma is the decimal point;
    with only a comma it is the decimal point.  No token, or an unreadable one, gives NULL.
    """
    return _price_token(c).try_cast("double")


def extract_price_decimal(c: Column | str) -> Column:
    """``extract_price`` read as decimal(38,9) instead of double."""
    return _price_token(c).try_cast(DECIMAL)


def classify_stock(c: Column | str) -> Column:
    """'indisponivel', 'em_estoque' or NULL from keywords in lower-cased text."""
    low = F.lower(_col(c))

    def any_of(words):
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        return cond

    return (F.when(any_of(OUT_OF_STOCK_WORDS), F.lit("indisponivel"))
            .when(any_of(IN_STOCK_WORDS), F.lit("em_estoque")))


def parse_flag(c: Column | str) -> Column:
    """Boolean from yes/no spellings after trim and lower case; anything else NULL."""
    t = F.lower(utrim(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))
