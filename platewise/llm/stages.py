"""Named stage tables that are materialized once per input, so an interrupted run can be resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from platewise.folders import Folder

_DONE_MARKER_PREFIX = "done-"


class StageTables:
    """Tables derived from file-backed ``inputs``, each stored in ``folder/NAME``.

    Each attempt writes to a new ``attempt-N`` directory and is committed by an empty ``done-attempt-N`` marker file.
    Nothing is overwritten or deleted. The folder is tagged with a fingerprint of each input file's path, size and
    modification time; a non-empty folder without a matching fingerprint is rejected on construction. Concurrent
    writers are not supported.
    """

    def __init__(self, folder: str, *inputs: DataFrame):
        self._spark = inputs[0].sparkSession
        self.folder = str(folder).rstrip("/")
        input_marker = "-".join(["input", *map(_fingerprint, inputs)])
        root_dir = Folder(self._spark, self.folder)
        if not root_dir.names():
            root_dir.touch(input_marker)
        elif input_marker not in root_dir.names():
            raise FileExistsError(
                f"{folder} is neither empty nor left by a run on the same input."
            )

    def table(self, name: str, build: Callable[[str], DataFrame]) -> DataFrame:
        """Read the named table, building it first if no committed attempt exists.

        ``build`` receives an unused directory for auxiliary files and returns the DataFrame to write.
        """
        table_dir = Folder(self._spark, f"{self.folder}/{name}")
        attempt = next(
            (
                entry.removeprefix(_DONE_MARKER_PREFIX)
                for entry in table_dir.names()
                if entry.startswith(_DONE_MARKER_PREFIX)
            ),
            None,
        )
        if attempt is None:
            attempt = f"attempt-{len(table_dir.names()) + 1}"
            build(f"{self.folder}/{name}/{attempt}/files").write.parquet(
                f"{self.folder}/{name}/{attempt}/rows"
            )
            table_dir.touch(_DONE_MARKER_PREFIX + attempt)
        return self._spark.read.parquet(f"{self.folder}/{name}/{attempt}/rows")


def _fingerprint(table: DataFrame) -> str:
    """Hash the table's file metadata to detect added, removed or rewritten non-empty files. Reads no data columns."""
    files_df = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files_df.selectExpr(
        "lpad(hex(coalesce(bit_xor(xxhash64(*)), 0)), 16, '0')"
    ).first()[0]
