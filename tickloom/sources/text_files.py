"""Read folders of small text files as a download log, with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    replace,
    shiftleft,
    shiftrightunsigned,
    unix_seconds,
    url_decode,
    xxhash64,
)


def read_whole_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively read each matching file's `stem` (its name without the extension), `text` and `arrival`.

    `arrival` is a sort key based on modification time. A hash of the path breaks ties within the same second.
    """
    files = spark.read.text(
        folder,
        wholetext=True,
        pathGlobFilter=f"*.{extension}",
        recursiveFileLookup=True,
    )
    # Spark percent-encodes file names. Escape literal plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    mtime_seconds = unix_seconds("_metadata.file_modification_time")
    return files.select(
        (
            shiftleft(mtime_seconds, 30)
            + shiftrightunsigned(xxhash64("_metadata.file_path"), 34)
        ).alias("arrival"),
        left(file_name, length(file_name) - len(extension) - 1).alias("stem"),
        col("value").alias("text"),
    )
