"""What the queries return, stated plainly in DuckDB SQL so that tests can compare the two.

Statements read the input tables by name. `{{other}}` stands for the text of `other.sql` in
brackets, and `{{other a b}}` also puts `a` and `b` in place of its `$1` and `$2`.
"""

import re
from importlib.resources import files


def statement(name: str, *arguments: str) -> str:
    """The complete SQL of `name`."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    text = re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1], text)
    return re.sub(
        r"\{\{([\w. ]+)\}\}", lambda match: f"({statement(*match[1].split())})", text
    )
