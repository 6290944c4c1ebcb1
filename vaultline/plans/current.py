"""The current version of each key of a stored satellite, kept in a table of its own.

Change detection needs only the latest stored version of a key.  The table
``<satellite>_current`` holds it for all rows up to a certain write of the
satellite; the writes after that are read as they are and taken into the table
from time to time.  So a load reads little history, however long it grows.

What is taken in becomes a folder of its own, merged only with folders that hold
no more rows.  So a row is rewritten a few times at most, not with every
twentieth load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vaultline.operators.temporal import latest_per_key
from vaultline.sources.store import TableStore

#: Writes of a satellite after which they are taken into its table of current versions.
RECENT_WRITES = 20


def current_versions(store: TableStore, satellite: str, keys: Sequence[str], hashdiff: str = "hashdiff") -> DataFrame:
    """Rows (keys, load_date, hashdiff) among which the latest of each key is its latest stored version.

    The table follows the satellite's list of folders: if the one that it was
    made up to is gone, after a refresh or an undone batch, it is made anew.
    """
    name, version = f"{satellite}_current", store.version(satellite)
    folders, known = [p.folder for p in version.parts], store.version(name)
    taken = list(known.parts) if known and known.parts[-1].batch in folders else []
    recent = version.parts[folders.index(taken[-1].batch) + 1:] if taken else version.parts
    rows = store.read_parts(satellite, version.schema, recent).select(*keys, "load_date", hashdiff)
    if len(recent) <= RECENT_WRITES and (taken or not known):
        if not taken:
            return rows
        return store.read(name).unionByName(rows) if recent else store.read(name)
    size = sum(p.rows for p in recent)
    while taken and taken[-1].rows <= size:
        size += taken[-1].rows
        rows = rows.unionByName(store.read_parts(name, known.schema, [taken.pop()]))
    kept = {p.folder for p in taken}
    store.change(name, [(latest_per_key(rows, list(keys), "load_date", [hashdiff]), "")], folders[-1] if folders else "",
                 lambda part: part.folder not in kept)
    return store.read(name)
