"""SQL parsers for exported strings. Malformed input parses to null instead of raising an error."""

PRICE_TYPE = "decimal(18,4)"
TICKS_PER_UNIT = 10_000


def parse_date_number(text: str) -> str:
    """Parse exactly eight ASCII digits as a `yyyyMMdd` integer in the years 1 to 9999.

    Combined with `date_from_number`, this is several times faster than a pattern and a formatter.
    """
    # The cast accepts a sign or whitespace, but only at the ends, so checking those is enough.
    guard = f"{text} BETWEEN '00010101' AND '99991231' AND substr({text}, 8) BETWEEN '0' AND '9'"
    return f"if(octet_length({text}) = 8 AND {guard}, try_cast({text} AS int), NULL)"


def date_from_number(number: str) -> str:
    """Convert a `parse_date_number` result to a date; null if it is not a valid calendar date."""
    year = f"int({number} div 10000)"
    month = f"int({number} div 100 % 100)"
    day = f"{number} % 100"
    return f"""CASE
        WHEN {month} = 0 OR {month} > 12 OR {day} = 0 THEN NULL
        WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
            THEN make_date({year}, {month}, {day})
    END"""


def normalize_price_text(text: str) -> str:
    """Strip thousands separators and surrounding spaces from a price string."""
    return f"trim(replace({text}, ',', ''))"


def price(text: str) -> str:
    """Parse a plain decimal such as `1,146.99`, rounding half up to four decimal places."""
    normalized = normalize_price_text(text)
    is_decimal = _matches(normalized, r"-?[0-9]++(?:\.[0-9]++)?")
    return f"CASE WHEN {is_decimal} THEN try_cast({normalized} AS {PRICE_TYPE}) END"


def parse_price_ticks(text: str) -> str:
    """Parse a `price` into integer ticks (ten-thousandths), stored as a double.

    Integer values sum exactly in any order, like decimals but at half the cost per row. Nearly all
    prices are short enough for an exact fast path that skips the decimal cast.
    """
    is_short = _matches(text, r"[0-9]{1,9}+(?:\.[0-9]{1,4}+)?")
    decimal_fallback = f"double({price(text)} * {TICKS_PER_UNIT})"
    return (
        f"if({is_short}, rint(double({text}) * {TICKS_PER_UNIT}), {decimal_fallback})"
    )


def mean_price(text: str) -> str:
    """Average a group's parseable prices; null if there are none."""
    ticks = parse_price_ticks(text)
    return f"try_divide(sum({ticks}) / {TICKS_PER_UNIT}, count({ticks}))"


def is_bad_price(text: str) -> str:
    """Build a predicate matching malformed prices, excluding null and blank values."""
    return f"coalesce({normalize_price_text(text)} != '' AND ({price(text)}) IS NULL, false)"


def parse_integer(text: str) -> str:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return (
        f"CASE WHEN {_matches(text, '-?[0-9]++')} THEN try_cast({text} AS bigint) END"
    )


def value_or_raise(value: str, is_malformed: str, column: str) -> str:
    """Return `value`, or fail the job and report the raw `column` text if `is_malformed` holds."""
    return f"if({is_malformed}, raise_error(concat('malformed {column}: ', {column})), {value})"


def _matches(text: str, pattern: str) -> str:
    # Unlike `$`, `\z` does not accept a trailing line break.
    return rf"{text} RLIKE r'^{pattern}\z'"
