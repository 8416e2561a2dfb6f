"""Small-file I/O and directory listing on any file system that Spark supports."""

import uuid
from datetime import UTC, datetime
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for use by Python code on executors."""
    # Hadoop doesn't URL-encode its paths and uses the s3a scheme for S3.
    arrow_uri = (
        uri.removeprefix("file:")
        if uri.startswith("file:")
        else quote(uri, "/:@").replace("s3a://", "s3://")
    )
    return fs.FileSystem.from_uri(arrow_uri)


class Folder:
    """A directory accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, which resolves to the same location in every process."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def make(self) -> None:
        self._system.mkdirs(self._hadoop_path(self.path))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{generate_unique_name()}.draft")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")
