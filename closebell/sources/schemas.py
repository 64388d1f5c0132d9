"""Input table schemas, CSV options, and schema and key validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

QUOTES = "ticker string, trade_date date, adj_close double, loaded_at timestamp_ntz"
QUOTE_UPDATES = (
    "update_id bigint, ticker string, trade_date date, adj_close double, "
    "withdrawn boolean, issued_at timestamp_ntz"
)
INDICES = (
    "symbol string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, adj_close double, volume double"
)
INDEX_FILE_LINES = "file_id bigint, symbol string, line_no int, line_text string"
CALENDAR = "cal_date date, y int, m int, d int, dow string, trading smallint"
MARKET_HOLIDAYS = "market string, holiday_date date, holiday_name string"
PRIOR_EXCLUSIONS = "ticker string, reason string"
MEMBERS = "portfolio_id bigint, symbol string, held_weight double"
CORPORATE_ACTIONS = "action_id bigint, ticker string, ex_date date, split_factor double, announced_at timestamp_ntz"

MAX_SYMBOL_LENGTH = 16

# RFC 4180 CSV options that round-trip every symbol unchanged. By default Spark trims values on
# write and reads a quoted empty string as null; a null sentinel that never occurs prevents the latter.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}


def require_columns(df: DataFrame, schema: str, table_name: str) -> None:
    """Raise ValueError if any column in ``schema`` is missing from the DataFrame or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{table_name} has the wrong schema: {'; '.join(mismatches)}")


def require_unique_key(df: DataFrame, key_cols: list[str], table_name: str) -> None:
    """Raise ValueError, with up to three examples, if any key is null or duplicated."""
    is_invalid = F.col("n_rows") > 1
    for col_name in key_cols:
        is_invalid = is_invalid | F.col(col_name).isNull()
    examples = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("n_rows"))
        .filter(is_invalid)
        .take(3)
    )
    if examples:
        raise ValueError(f"{table_name} has null or repeated keys, such as {examples}")
