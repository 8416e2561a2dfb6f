"""Factories for synthetic input table rows, populating only the fields a test needs."""

from datetime import datetime

from portalworks.plans import AS_OF


def make_file_row(path, body, modified_at=AS_OF):
    return {
        "path": path,
        "feed": path.split("/")[0],
        "modified_at": modified_at,
        "size_bytes": 1 << 18,
        "body": body,
    }


def package(name, *resources, **overrides):
    return {
        "name": name,
        "portal": "public",
        "package_id": f"id-{name}",
        "resources": list(resources),
    } | overrides


def make_datastore_resource(resource_id, *columns, **overrides):
    fields = [{"id": column} for column in columns]
    return {
        "id": resource_id,
        "datastore_active": "true",
        "url_type": "datastore",
        "fields": fields,
    } | overrides


def record(resource_id, **fields):
    return {
        "record_id": 1,
        "resource_id": resource_id,
        "loaded_at": datetime(2026, 5, 1),
        "record": list(fields.items()),
    }
