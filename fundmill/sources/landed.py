"""Raw landing tables for both feeds."""

from pyspark.sql import DataFrame, SparkSession

from fundmill import schemas


class _Table:
    """A descriptor that reads the Parquet table named after its attribute, using an explicit schema."""

    def __init__(self, schema: str):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, tables: "LandedTables", owner: type) -> DataFrame:
        return tables.spark.read.schema(self.schema).parquet(
            f"{tables.folder}/{self.name}.parquet"
        )


class LandedTables:
    """The landed tables in a folder, each stored as a Parquet file or folder called `NAME.parquet`.

    `row_id`, `file_id` and `response_id` are unique and increase with each delivery. These IDs, the landing time
    and the request fields are never null; any other value may be null or invalid.
    """

    vendor_bars = _Table(schemas.VENDOR_BARS)
    primary_bars = _Table(schemas.PRIMARY_BARS)
    export_files = _Table(schemas.EXPORT_FILES)
    arrow_files = _Table(schemas.ARROW_FILES)
    day_export = _Table(schemas.DAY_EXPORT)
    fund_export = _Table(schemas.FUND_EXPORT)
    fund_feed = _Table(schemas.FUND_FEED)
    sector_members = _Table(schemas.SECTOR_MEMBERS)
    snapshot_responses = _Table(schemas.SNAPSHOT_RESPONSES)
    series_responses = _Table(schemas.SERIES_RESPONSES)
    index_quotes = _Table(schemas.INDEX_QUOTES)
    trading_days = _Table(schemas.TRADING_DAYS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def history_files(self) -> DataFrame:
        """The export files with full price histories, whose columns are resolved by position."""
        return self.export_files.where("folder = 'full'")

    @property
    def supplement_files(self) -> DataFrame:
        """The export files with close, turnover and NAV, whose columns are resolved by header name."""
        return self.export_files.where("folder = 'supplement'")
