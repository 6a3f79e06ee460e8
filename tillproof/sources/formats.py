"""File formats for stored tables."""

from collections.abc import Sequence
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillproof.schemas import ColumnTypes, conform, to_ddl, require_columns


def create_stream_reader(spark: SparkSession, schema: ColumnTypes) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time.

    Late-arriving and restored files keep old timestamps, and by default Spark silently skips files
    over a week older than the newest. This ``maxFileAge`` puts the cutoff well before 1970.
    """
    return spark.readStream.schema(to_ddl(schema)).option("maxFileAge", "365000d")


class FileFormat(Protocol):
    """Interface for reading and writing a table in a specific file format."""

    def load(
        self, reader: DataFrameReader, paths: list[str], schema: ColumnTypes
    ) -> DataFrame:
        """Read files or folders with the given schema."""

    def follow(self, reader: DataStreamReader, path: str) -> DataFrame:
        """Read a folder as a streaming source."""

    def save(self, writer: DataFrameWriter, path: str) -> None:
        """Write to ``path`` using the configured writer."""


class Parquet(FileFormat):
    """Parquet format using the session's settings."""

    def load(
        self, reader: DataFrameReader, paths: list[str], schema: ColumnTypes
    ) -> DataFrame:
        return conform(reader.schema(to_ddl(schema)).parquet(*paths), schema)

    def follow(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.parquet(path)

    def save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)


class Csv(FileFormat):
    """CSV format that round-trips values losslessly, with a header in every file.

    Null is an empty field and an empty string is ``""``. Surrounding whitespace, quotes and line
    breaks are preserved. Columns are matched by name against the first file's header, which all
    files must share. A missing ``required`` column raises an error; any other is read as null.
    """

    _DIALECT = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    _READING = {
        **_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Spark reads any string equal to nullValue as null, even when quoted. With a sentinel that
        # never occurs in the data, only unquoted empty fields are null.
        "nullValue": uuid4().hex,
        # The parser otherwise defaults this to NUL, which drops NUL characters from the data.
        "charToEscapeQuoteEscaping": '"',
    }

    # Multiline CSV files aren't splittable across tasks, so cap their size.
    _ROWS_PER_FILE = 2_000_000

    def __init__(self, required: Sequence[str] = ()):
        self._required = tuple(required)

    def load(
        self, reader: DataFrameReader, paths: list[str], schema: ColumnTypes
    ) -> DataFrame:
        reader = reader.options(**self._READING)
        header = reader.csv(paths[0]).columns
        require_columns(header, self._required, f"the header of {paths[0]}")
        file_schema = {name: schema.get(name, "string") for name in header}
        return conform(reader.schema(to_ddl(file_schema)).csv(paths), schema)

    def follow(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.options(**self._READING).csv(path)

    def save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(maxRecordsPerFile=self._ROWS_PER_FILE, **self._DIALECT).csv(path)


PARQUET = Parquet()
