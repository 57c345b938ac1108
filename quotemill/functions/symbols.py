"""Normalisation and validation of symbols from quotes and user input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName, as_column

# A trading pair is a coin code followed by this quote currency.
QUOTE_CURRENCY = "USDT"


def has_symbol(symbol: ColumnOrName = "symbol") -> Column:
    """Return a filter condition for symbols that are neither null nor empty."""
    return as_column(symbol) != ""


def tidy_entry(entry: ColumnOrName) -> Column:
    """Normalise user input by trimming whitespace and converting it to upper case."""
    return F.upper(F.regexp_replace(entry, r"(?U)^\s+|\s+\z", ""))


def is_valid_symbol(symbol: ColumnOrName) -> Column:
    """Check whether the symbol consists of three or more Unicode letters or digits."""
    return as_column(symbol).rlike(r"^[\p{L}\p{N}]{3,}\z")


def split_symbols(symbols: ColumnOrName) -> Column:
    """Split a comma-separated list into normalised entries, keeping empty and duplicate ones."""
    return F.transform(F.split(symbols, ","), tidy_entry)


def parse_valid_symbols(symbols: ColumnOrName) -> Column:
    """Return the distinct valid symbols in a comma-separated list."""
    return F.array_distinct(F.filter(split_symbols(symbols), is_valid_symbol))


def to_trading_pair(coin: ColumnOrName) -> Column:
    """Convert a coin code to its trading pair symbol."""
    return F.concat(F.upper(coin), F.lit(QUOTE_CURRENCY))
