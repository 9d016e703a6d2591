"""Find directories that are no longer referenced by any table.

Jobs never delete stored files, since a reader may still be using them. The retention period is up to the
operator: pass these directories to the storage system's cleanup process after a run completes.
"""

from carstrata.storage.location import Location, format_numbered_name
from carstrata.storage.silver import SILVER_TABLE_NAME, SilverStore
from carstrata.storage.tables import AppendTable, SnapshotTable
from carstrata.storage.warehouse import Warehouse


def find_superseded_folders(warehouse: Warehouse) -> list[Location]:
    """List old table versions and generations, upserts superseded by compaction, and orphaned staging paths."""
    superseded_dirs = []
    for table_dir in warehouse.root.children("[!_]*"):
        if table_dir.name == SILVER_TABLE_NAME:
            superseded_dirs += SilverStore(warehouse).superseded()
        else:
            first_live_name = format_numbered_name(
                AppendTable.prefix, AppendTable(table_dir).notes().get("first_live", 0)
            )
            superseded_dirs += [
                commit_dir
                for commit_dir in table_dir.children(f"{AppendTable.prefix}*")
                if commit_dir.name < first_live_name
            ]
            superseded_dirs += (
                table_dir.children(f"{SnapshotTable.prefix}*")[:-1]
                + table_dir.abandoned_attempts()
            )
    return superseded_dirs
