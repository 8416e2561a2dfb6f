"""Validate the schemas in Parquet footers before reading any rows."""

from collections.abc import Container, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from portalworks.operators.project import MissingColumnsError


def require_stored_columns(
    df: DataFrame, validated_files: Container[str] = ()
) -> list[str]:
    """Raise if any file in a Parquet scan is missing a column, which Spark would silently read as null.

    One footer is read on the driver, which catches a feed-wide schema change without a Spark job; the
    rest are read on executors. A ``column=value`` partition directory counts as providing that column.
    Skips files in ``validated_files`` and returns the newly validated ones.
    """
    spark = df.sparkSession
    files = [file for file in df.inputFiles() if file not in validated_files]
    for file in files[:1]:
        _require_in_file(spark, file, df.columns)
    for file in _find_suspect_files(spark, files[1:], df.columns):
        _require_in_file(spark, file, df.columns)
    return files


def _require_in_file(spark: SparkSession, uri: str, columns: Sequence[str]) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    file_schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    if missing_columns := [
        name
        for name in columns
        if not file_schema.containsField(name) and f"/{name}=" not in uri
    ]:
        raise MissingColumnsError(missing_columns, uri)


def _find_suspect_files(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> Iterator[str]:
    """Yield files that are missing a column or that PyArrow cannot open, e.g. on storage only Spark supports."""

    def filter_suspect_files(batches):
        import pyarrow.parquet as pq

        def is_suspect(uri):
            try:
                file_columns = set(pq.read_schema(uri.replace("s3a://", "s3://")).names)
            except (OSError, ValueError, NotImplementedError):
                return True
            return any(
                name not in file_columns and f"/{name}=" not in uri for name in columns
            )

        for batch in batches:
            yield batch.filter([is_suspect(uri) for uri in batch["uri"].to_pylist()])

    if files:
        uris_df = spark.createDataFrame([(file,) for file in files], "uri STRING")
        yield from (
            row.uri
            for row in uris_df.mapInArrow(
                filter_suspect_files, uris_df.schema
            ).collect()
        )
