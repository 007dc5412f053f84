"""Independent DuckDB statements of what the queries return, for tests to compare with.

Each statement is a file in the `sql` folder of the package that holds the query. `${package/name}`
inside a file stands for the text of another one.
"""

import re
from importlib.resources import files


def load_crosscheck_sql(package: str, name: str) -> str:
    """The statement `name` of `package`, with everything that it includes filled in."""
    text = (files("barhouse") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)/(\w+)\}",
        lambda include: load_crosscheck_sql(*include.groups()),
        text,
    )
