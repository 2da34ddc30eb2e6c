"""Query plans: billing, reports, payment intervals, currency, audits, imports and analyses.

Some queries have a `.sql` file beside these modules: DuckDB SQL, over the tables registered
as views under their names, that states what the query returns in the plainest join form.
The tests compare each such query with its SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of what query `name` returns.

    A file may use another query's result as a subquery by writing its name in upper case
    between double underscores, e.g. `(__LATE_FEES__)`.
    """
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"__([A-Z0-9_]+)__", lambda m: reference_sql(m.group(1).lower()), text)
