"""Export reports as plain CSV directories at a fixed path."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.sources.folders import Folder

# RFC 4180 with a header row, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, folder: str, name: str = "report") -> None:
    """Write `df` as standard CSV to the directory `name` under `folder`.

    The report is fully staged before it is published, so a failed run leaves the previous one
    intact. The previous report is archived under `earlier_reports`, since jobs never delete data.
    """
    output_dir = Folder(df.sparkSession, folder)
    staging_path = output_dir.new_draft()
    df.write.options(**CSV_OPTIONS).csv(staging_path)
    if output_dir.has(name):
        archive = Folder(df.sparkSession, f"{output_dir.path}/earlier_reports")
        archive.create()
        archive_suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        archive.move_in(f"{output_dir.path}/{name}", f"{name}-until-{archive_suffix}")
    output_dir.move_in(staging_path, name)
