"""Reference SQL for cross-checking query results in DuckDB.

Each statement is named after its query and stored in the `sql` folder of that query's package.
The statements read the input tables as views and favour clarity over speed, so they are
independent of the Spark implementations. No job uses them.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def with_shared_definitions(statement: str) -> str:
    """Wrap a statement so it can reference shared definitions such as `facts` and `raw_staged`."""
    definitions = (_PACKAGE / "sql" / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def crosscheck_statements() -> dict[str, str]:
    """Return all reference statements, with shared definitions included, keyed by query name."""
    sql_paths = sorted(_PACKAGE.glob("*/sql/*.sql"))
    return {
        path.stem: with_shared_definitions(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
