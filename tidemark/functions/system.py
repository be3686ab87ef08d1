"""System schemas of the source database, which every catalog job leaves out."""

from __future__ import annotations

from pyspark.sql import Column

# Owners that belong to the database itself (matched exactly, case counts).
SYSTEM_SCHEMAS = (
    "ANONYMOUS", "APEX_PUBLIC_USER", "APEX_030200", "APEX_040000", "APEX_050000",
    "APPQOSSYS", "AUDSYS", "AURORA$JIS$UTILITY$", "AURORA$ORB$UNAUTHENTICATED",
    "CTXSYS", "DBSFWUSER", "DBSNMP", "DIP", "DMSYS", "DVSYS", "DVF", "EXFSYS",
    "FLOWS_30000", "FLOWS_FILES", "GDOSYS", "GGSYS", "GSMADMIN_INTERNAL",
    "GSMCATUSER", "GSMUSER", "LBACSYS", "MDDATA", "MDSYS", "MGMT_VIEW", "ODM",
    "ODM_MTR", "OJVMSYS", "OLAPSYS", "ORACLE_OCM", "ORDDATA", "ORDPLUGINS",
    "ORDSYS", "OSE$HTTP$ADMIN", "OUTLN", "PDBADMIN", "REMOTE_SCHEDULER_AGENT",
    "SI_INFORMTN_SCHEMA", "SPATIAL_WFS_ADMIN_USR", "SPATIAL_CSW_ADMIN_USR", "SYS",
    "SYS$UMF", "SYSBACKUP", "SYSDG", "SYSKM", "SYSMAN", "SYSRAC", "SYSTEM",
    "TRACESRV", "MTSSYS", "OASPUBLIC", "OWBSYS", "OWBSYS_AUDIT", "PERFSTAT",
    "WEBSYS", "WK_PROXY", "WKSYS", "WK_TEST", "WMSYS", "XDB", "XS$NULL",
)


def is_system(owner: Column) -> Column:
    return owner.isin(*SYSTEM_SCHEMAS)


def not_system(owner: Column) -> Column:
    """True for user schemas; a NULL owner is neither (as with SQL NOT IN)."""
    return ~owner.isin(*SYSTEM_SCHEMAS)
