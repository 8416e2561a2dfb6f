"""Registry of named sources, for feeds that need a custom reader before the shared load step."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.operators.project import require_columns

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Source:
    reader: Reader
    fields: Sequence[Field]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the source and validate that it has the declared columns."""
        df = self.reader(spark, data_dir)
        require_columns(df, (field.name for field in self.fields))
        return df


class SourceRegistry(dict[str, Source]):
    """Sources keyed by name. Each reader takes a Spark session and the input data directory."""

    def __missing__(self, name: str) -> Source:
        raise LookupError(f"No source is registered as {name!r}")

    def register(
        self, name: str, fields: Sequence[Field] = ()
    ) -> Callable[[Reader], Reader]:
        """Return a decorator that registers a reader under a unique name."""

        def decorator(reader: Reader) -> Reader:
            if name in self:
                raise ValueError(f"A source named {name!r} is already registered")
            self[name] = Source(reader, fields)
            return reader

        return decorator
