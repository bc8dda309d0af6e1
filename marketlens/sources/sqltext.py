"""Building blocks for the reference SQL kept beside each query.

The reference SQL states a query's result in plain SQL over the raw tables,
registered as views under their own names (DuckDB dialect). It is used by the
test suite to check the Spark plans. `stored(...)` opens a WITH clause whose
CTEs `s_<table>` hold the stored rows: the first row per warehouse key in file
order.
"""

from __future__ import annotations

from marketlens.sources.tables import SPECS


def stored_cte(name: str) -> str:
    key = ", ".join(SPECS[name].key)
    return (
        f"s_{name} AS (SELECT * EXCLUDE (_pos, _rn) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _pos) AS _rn "
        f"FROM (SELECT *, row_number() OVER () AS _pos FROM {name})) WHERE _rn = 1)"
    )


def stored(*names: str) -> str:
    return "WITH " + ",\n".join(stored_cte(n) for n in names)
