"""Dataset configs declared in YAML files. See the README for the format.

Three legacy keys are also supported: ``agol`` for ``feature_service``,
``dag_owner_name`` for ``job_owner``, and ``info: {notes: ...}`` for ``notes``.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import create_report_df
from portalworks.sources.tables import SCHEMAS

Declaration = Mapping[str, object]


@dataclass(frozen=True)
class Resource:
    """The source location, read options and schema of one table in a dataset."""

    url: str
    format: str
    fields: Sequence[Field]
    key: Sequence[str] = ()
    encoding: str = "utf-8"
    quoted_line_breaks: bool = True
    record_path: str | None = None
    sheet: str | None = None
    feature_service: bool = False
    where: str | None = None
    multi: bool = False
    custom_reader: str | None = None

    @classmethod
    def declared(cls, config: Declaration) -> "Resource":
        key = (config.get("datastore_upsert") or {}).get("primary_key", ())
        return cls(
            url=config["url"],
            format=config["format"].lower(),
            fields=[_build_field(attribute) for attribute in config["attributes"]],
            key=(
                [column.strip() for column in key.split(",")]
                if isinstance(key, str)
                else key
            ),
            encoding=config.get("encoding", "utf-8"),
            quoted_line_breaks=config.get("quoted_line_breaks", True),
            record_path=config.get("jsonpath"),
            sheet=config.get("sheet"),
            feature_service=_is_feature_service(config),
            where=config.get("query_params"),
            multi=bool(config.get("multi")),
            custom_reader=config.get("custom_reader"),
        )


def _is_feature_service(config: Declaration) -> bool:
    return bool(config.get("feature_service") or config.get("agol"))


def _get_notes(attribute: Declaration) -> str | None:
    return attribute.get("notes") or (attribute.get("info") or {}).get("notes")


def _build_field(attribute: Declaration) -> Field:
    name = str(attribute.get("target_name") or attribute["id"])
    source = str(attribute.get("source_name") or attribute["id"])
    parsed_as = attribute.get("parsed_as")
    return Field(
        name,
        attribute["type"],
        source,
        attribute.get("format"),
        _get_notes(attribute),
        parsed_as,
    )


def read_declarations(paths: Iterable[str | Path]) -> dict[str, Declaration]:
    """Read dataset declarations from YAML files or directories, keyed by dataset name."""
    datasets = {}
    for path in map(Path, paths):
        for file in sorted(path.glob("*.y*ml")) if path.is_dir() else [path]:
            file_datasets = yaml.safe_load(file.read_text(encoding="utf-8")) or {}
            if duplicate_names := file_datasets.keys() & datasets.keys():
                raise ValueError(
                    f"{file} declares {', '.join(sorted(duplicate_names))} a second time"
                )
            datasets |= file_datasets
    return datasets


def to_job_configs_df(
    spark: SparkSession, datasets: Mapping[str, Declaration]
) -> DataFrame:
    """Convert declarations to unvalidated ``job_configs`` rows, so they can be validated downstream."""

    def normalize_resource(name: str, resource: Declaration) -> Declaration:
        attributes = [
            {**attribute, "notes": _get_notes(attribute)}
            for attribute in resource.get("attributes") or []
        ]
        return {
            **resource,
            "name": name,
            "feature_service": _is_feature_service(resource),
            "attributes": attributes,
        }

    rows = (
        {
            **dataset,
            "config_id": config_id,
            "package_name": name,
            "engine": "declared",
            "job_owner": dataset.get("job_owner", dataset.get("dag_owner_name")),
            "resources": [
                normalize_resource(key, resource or {})
                for key, resource in (dataset.get("resources") or {}).items()
            ],
        }
        for config_id, (name, dataset) in enumerate(datasets.items(), 1)
    )
    return create_report_df(spark, rows, SCHEMAS["job_configs"])
