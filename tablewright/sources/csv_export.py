"""CSV exports that round-trip losslessly.

Null is an empty field and the empty string is ``""``, so no string can be mistaken for null.
Only single-column exports write a null sentinel, because readers skip empty lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.storage.files import Location, SharedPath
from tablewright.storage.journal import Journal

# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
ROWS_PER_FILE = 1_000_000

_PREFIX = "export_"
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Without this option, the reader drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class CsvExport:
    """An export location that points to one complete directory of CSV files with headers."""

    def __init__(self, spark: SparkSession, location: Location):
        self.location = SharedPath(spark, location)
        self._journal = Journal(self.location / "_published")

    @property
    def folder(self) -> SharedPath:
        """The directory containing the current export."""
        if not self._journal.record:
            raise FileNotFoundError(f"nothing was exported to {self.location}")
        return self.location / self._journal.record["folder"]

    def write(self, df: DataFrame) -> None:
        """Write a new export and publish it once all files are complete.

        The previous export is deleted only if this process wrote it. Exports from earlier
        processes are left for their owner to clean up; ``unused_folders`` lists them.
        """
        previous_dir = self.folder.if_own() if self._journal.record else None
        export_dir = self.location.new_folder(_PREFIX)
        null_value = _null_marker(export_dir) if len(df.columns) == 1 else ""
        writer = df.write.options(
            **_CSV_OPTIONS, nullValue=null_value, maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.mode("append").csv(str(export_dir))
        self._journal.commit(
            {"folder": export_dir.name, "schema": df.schema.jsonValue()}
        )
        if previous_dir:
            previous_dir.remove()

    def unused_folders(self) -> list[str]:
        """List the directories left behind by superseded or failed exports."""
        exports = [name for name in self.location.names() if name.startswith(_PREFIX)]
        return [
            f"{self.location}/{name}" for name in exports if name != self.folder.name
        ]

    def read(self) -> DataFrame:
        """Read the current export using the schema it was written with."""
        export_dir = self.folder
        schema = StructType.fromJson(self._journal.record["schema"])
        # Spark reads an unquoted empty field as ``nullValue``, then nulls every matching string.
        # A sentinel that never occurs in the data preserves ``""`` as an empty string.
        reader = export_dir.spark.read.options(
            **_CSV_OPTIONS, nullValue=_null_marker(export_dir)
        )
        return reader.csv(str(export_dir), schema, multiLine=True, mode="FAILFAST")


def _null_marker(export_dir: SharedPath) -> str:
    """Return a collision-free null sentinel: the data predates the random directory name."""
    return f"null_in_{export_dir.name}"
