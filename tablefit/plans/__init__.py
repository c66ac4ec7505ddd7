"""End-to-end jobs, one module per dataset family.

Some jobs have a reference statement in SQL beside their module (``*.sql``):
DuckDB SQL over the same tables, registered as views under their names, that
states exactly what the job returns. Tests compare the two.
"""

from __future__ import annotations

import pathlib

_HERE = pathlib.Path(__file__).parent


def sql_file(name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` kept beside the job modules."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
