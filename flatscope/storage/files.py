"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match ``pattern``."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to a new path, which may be on a different file system."""
    path_args = (*hadoop_path(spark, source), *hadoop_path(spark, target))
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *path_args, delete_source, overwrite, spark._jsc.hadoopConfiguration()
    )


def parquet_writer(rows: DataFrame, repetitive: bool = False) -> DataFrameWriter:
    """Return a writer for ``rows``, using Zstandard without dictionary encoding if ``repetitive`` is set.

    Set it for data with repeated sequences of values, which dictionary encoding would hide from the compressor.
    """
    return rows.write.options(
        **(
            {"compression": "zstd", "parquet.enable.dictionary": False}
            if repetitive
            else {}
        )
    )
