"""Reference DuckDB SQL for the predefined jobs. The tests compare the Spark output against its results."""

from pathlib import Path

_FOLDER = Path(__file__).parent


def expected_sql(name: str) -> str:
    """Return the statement in `<name>.sql`, prefixed with the shared definitions in `_shared.sql`."""
    shared_sql, statement = (
        (_FOLDER / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("_shared", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{statement})"
