"""Column names and schemas for the pipeline layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.errors import MissingColumnsError

# Fields of a source payment record, in their usual order.
SOURCE_FIELDS = (
    "step",
    "customer",
    "age",
    "gender",
    "zipcodeori",
    "merchant",
    "zipmerchant",
    "category",
    "amount",
    "fraud",
)

# Fields required for detection; the silver layer drops the other source fields.
REQUIRED_COLUMNS = ("amount", "customer", "gender", "merchant")

PAIR_KEY = ("merchant", "customer")

# A finding is a pattern match for a merchant and customer. A detection is a finding as reported by one run.
FINDING_KEY = ("patternid", "merchant", "customer")
MATCH_COLUMNS = ("patternid", "actiontype", "customer", "merchant")
DETECTION_COLUMNS = (*MATCH_COLUMNS, "detectiontime", "starttime")


def require_column_names(
    names: Sequence[str], required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Fail fast with a `MissingColumnsError` listing every required column missing from `names`."""
    present = {name.lower() for name in names}
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(missing)


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Validate the columns of `df` with `require_column_names` and return it unchanged."""
    require_column_names(df.columns, required)
    return df


def quoted(name: str) -> str:
    """Escape and backtick-quote `name` for use as a Spark SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer prune the branch from any query plan."""
    return spark.createDataFrame([], schema).limit(0)
