"""Table and view metadata, and the DDL clauses that store it in the catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from skyledger.functions.sql_text import string_literal

BUILT_FROM = "built_from"


@dataclass(frozen=True)
class Description:
    """The comment, column comments and upstream relation of a table or view."""

    text: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)
    built_from: str | None = None

    def column_clause(self, column: str) -> str:
        """Return the COMMENT clause for `column`, or an empty string if it has no comment."""
        return _comment_clause(self.columns.get(column))

    def relation_clauses(self) -> str:
        """Return the COMMENT and lineage TBLPROPERTIES clauses for the table or view, if set."""
        if self.built_from is None:
            return _comment_clause(self.text)
        lineage = f"TBLPROPERTIES ({BUILT_FROM} = {string_literal(self.built_from)})"
        return f"{_comment_clause(self.text)} {lineage}"


def _comment_clause(text: str | None) -> str:
    return f"COMMENT {string_literal(text)}" if text else ""
