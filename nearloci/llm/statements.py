"""Reference implementations of the corpus queries in DuckDB SQL, to the extent that SQL can express them."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which runs against the tables listed in :mod:`.queries`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
