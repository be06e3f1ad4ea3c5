"""Load reference SQL statements, in DuckDB's dialect, that define each query's expected result.

Each package keeps them in its ``sql`` directory, and the tests compare the Spark jobs against them. A file that
starts with ``-- uses: a, b`` can reference the named statements as tables.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _find_statement_files(name: str, extra_roots: tuple[Path, ...]) -> list[Path]:
    return [
        path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]


def has_statement(name: str, *extra_roots: Path) -> bool:
    """Return whether the named statement exists in this library or in a package under ``extra_roots``."""
    return bool(_find_statement_files(name, extra_roots))


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load the named statement, inlining its dependencies as CTEs."""
    (path,) = _find_statement_files(name, extra_roots)
    sql = path.read_text(encoding="utf-8").strip()
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    dependencies, body = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
    ctes = [
        f"{dep} AS (\n{load_statement(dep, *extra_roots)}\n)"
        for dep in dependencies.replace(",", " ").split()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
