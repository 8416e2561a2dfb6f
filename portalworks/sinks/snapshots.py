"""Content-addressed snapshots, so that identical data is never backed up twice."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from portalworks.fields import Field
from portalworks.operators.fingerprint import fingerprint
from portalworks.sinks.loads import publish
from portalworks.sinks.table import Store, Table, Version


@dataclass(frozen=True)
class Snapshot:
    id: str
    table: Table
    written: bool


def take_snapshot(
    backup_store: Store,
    rows: DataFrame,
    fields: Sequence[Field] = (),
    known_id: str | None = None,
) -> Snapshot:
    """Store rows and field definitions under the rows' fingerprint, unless that snapshot already exists.

    Pass a precomputed fingerprint as ``known_id`` to avoid an extra pass over the data.
    """
    snapshot_id = known_id or fingerprint(rows)
    table = backup_store.table(snapshot_id, fields)
    is_new = not table.exists()
    if is_new:
        publish(table, rows)
    return Snapshot(snapshot_id, table, is_new)


def restore_snapshot(backup_store: Store, snapshot_id: str, table: Table) -> Version:
    """Overwrite a table's rows and field definitions with those of a snapshot."""
    snapshot_table = backup_store.table(snapshot_id)
    version = snapshot_table.current()
    fields = [
        Field(entry["id"], entry["type"], notes=entry["notes"])
        for entry in version.dictionary
    ]
    return publish(replace(table, fields=fields), snapshot_table.read(version))
