"""Parse table location strings.

``table:db.name`` refers to a table in the session catalog, a path ending in ``.orc`` to ORC files,
and any other path to Parquet files.
"""

_CATALOG_PREFIX = "table:"


def catalog_name(location: str) -> str | None:
    """Return the catalog table name for a location, or None if it is a path."""
    return (
        location.removeprefix(_CATALOG_PREFIX)
        if location.startswith(_CATALOG_PREFIX)
        else None
    )


def file_format(path: str) -> str:
    return "orc" if path.rstrip("/").endswith(".orc") else "parquet"
