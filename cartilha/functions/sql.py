"""Helpers for quoting and escaping SQL identifiers and literals.

Deeply nested expressions in this package are written as SQL strings, which need a single JVM call,
whereas the `Column` API would make a dozen calls per operator.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
