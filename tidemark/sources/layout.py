"""Descriptions of source tables: column names, source types and constraints.

A layout is what the migration plan knows about a source table before any
data is read.  The jobs use it to pick the columns to audit, the rules to
check and the conversions to apply.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def fold(name: str | None) -> str | None:
    """Fold a source name for the target: all upper case becomes lower case."""
    if name is None:
        return None
    return name.lower() if name == name.upper() else name


@dataclass(frozen=True)
class SourceColumn:
    name: str                      # source column name, e.g. FULL_NAME
    column: str                    # column of the exported DataFrame
    type_name: str                 # source type, e.g. VARCHAR2
    length: int | None = None      # declared length in characters
    precision: int | None = None
    scale: int | None = None
    nullable: bool = True
    target: str | None = None      # target name when the plan overrides the fold
    strip_zeros: bool = False      # load option: remove NUL bytes first

    @property
    def target_name(self) -> str:
        return self.target or fold(self.name)


@dataclass(frozen=True)
class SourceTable:
    schema: str                    # source schema, e.g. CRM
    name: str                      # source table name, e.g. GUESTS
    export: str                    # exported table holding its rows
    rowid: str | None              # row id column of the export, not a table column
    columns: tuple[SourceColumn, ...] = field(default_factory=tuple)
    migrate: bool = True

    @property
    def target_schema(self) -> str:
        return fold(self.schema)

    @property
    def target_name(self) -> str:
        return fold(self.name)
