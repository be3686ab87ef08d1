"""Layouts of the exported source tables the jobs read."""

from __future__ import annotations

from tidemark.sources.layout import SourceColumn, SourceTable

# CRM.GUESTS as exported to ``guest_export``: text and raw bytes as the
# source holds them, with the source row id in ``row_ref``.
GUESTS = SourceTable(
    schema="CRM",
    name="GUESTS",
    export="guest_export",
    rowid="row_ref",
    columns=(
        SourceColumn("GUEST_ID", "guest_id", "NUMBER", precision=12, scale=0, nullable=False),
        SourceColumn("FULL_NAME", "full_name", "VARCHAR2", length=60, strip_zeros=True),
        SourceColumn("NAT_NAME", "nat_name", "NVARCHAR2", length=60),
        SourceColumn("EMAIL", "email", "VARCHAR2", length=120, strip_zeros=True),
        SourceColumn("COUNTRY_CODE", "country_code", "CHAR", length=2),
        SourceColumn("BALANCE", "balance", "NUMBER", precision=12, scale=2),
        SourceColumn("BORN", "born", "DATE"),
        SourceColumn("PROFILE", "profile", "LONG"),
    ),
)

# CRM.BOOKINGS, exported already typed; loaded as it is.
BOOKINGS = SourceTable(schema="CRM", name="BOOKINGS", export="bookings", rowid=None)

# The columns that all exported partitioned tables share.
MEASUREMENTS = (
    SourceColumn("SHARE", "share", "FLOAT(24)"),
    SourceColumn("READING", "reading", "BINARY_DOUBLE"),
    SourceColumn("TOKEN", "token", "RAW(16)"),
    SourceColumn("LOGGED_AT", "logged_at", "TIMESTAMP(9)"),
    SourceColumn("SEEN_AT", "seen_at", "TIMESTAMP(6) WITH TIME ZONE"),
    SourceColumn("TOOK", "took", "INTERVAL DAY(2) TO SECOND(6)"),
)

# Check constraints of CRM.BOOKINGS, translated to Spark SQL.
BOOKINGS_CHECKS = {
    "bookings_amount_check": "amount >= 0",
    "bookings_status_check": "status IN ('CONFIRMED', 'CANCELLED', 'HELD', 'NO SHOW', 'CHECKED IN')",
}
