"""Grant, index and trigger relations over dictionary views.

All dictionary rows here are made up for the test.
"""

from tidemark.operators import catalog as C
from tidemark.sources.dictionary import Snapshot

TABLES = "source_id long, owner string, table_name string, temporary string, secondary string, nested string, " \
         "dropped string, mview_kind string, comments string"
CONS = "source_id long, owner string, table_name string, constraint_name string, constraint_type string, " \
       "index_owner string, index_name string"


def snapshot(spark):
    tables = spark.createDataFrame([
        (1, "APP", "T", "N", "N", "NO", "NO", None, None),
        (1, "APP", "NULLDROP", "N", "N", "NO", None, None, None),
        (1, "APP", "MV", "N", "N", "NO", "NO", "MVIEW", None),
        (1, "APP", "TMP", "Y", "N", "NO", "NO", None, None),
        (1, "SYS", "S", "N", "N", "NO", "NO", None, None),
    ], TABLES)
    cons = spark.createDataFrame([(1, "APP", "T", "T_PK", "P", None, "T_PK_IDX")], CONS)
    empty = spark.createDataFrame([], "source_id long")
    return Snapshot(tables, empty, cons, empty, empty, empty, empty)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_table_and_column_grants(spark):
    s = snapshot(spark)
    tab = spark.createDataFrame([
        (1, "APP", "T", "SELECT", "APP", "REPORTS", "YES"),
        (1, "APP", "NULLDROP", "SELECT", "APP", "REPORTS", "NO"),
        (1, "APP", "MV", "SELECT", "APP", "REPORTS", "NO"),
        (1, "APP", "TMP", "SELECT", "APP", "REPORTS", "NO"),
        (1, "APP", "T", "SELECT", "APP", "SYSTEM", "NO"),
        (1, "SYS", "S", "SELECT", "SYS", "APP", "NO"),
    ], "source_id long, owner string, table_name string, privilege string, grantor string, grantee string, "
       "grantable string")
    assert rows(C.table_privs(s, tab)) == [
        (1, "APP", "NULLDROP", "SELECT", "APP", "REPORTS", False), (1, "APP", "T", "SELECT", "APP", "REPORTS", True)]
    col = spark.createDataFrame([
        (1, "APP", "T", "C1", "UPDATE", "APP", "REPORTS", "NO"),
        (1, "APP", "NULLDROP", "C1", "UPDATE", "APP", "REPORTS", "NO"),
    ], "source_id long, owner string, table_name string, column_name string, privilege string, grantor string, "
       "grantee string, grantable string")
    assert rows(C.column_privs(s, col)) == [(1, "APP", "T", "C1", "UPDATE", "APP", "REPORTS", False)]


def test_index_expressions_leave_out_constraint_lob_and_view_indexes(spark):
    s = snapshot(spark)
    entries = C.index_expressions(s, spark.createDataFrame([
        (1, "APP", "T_PK_IDX", "APP", "T", "UNIQUE", "NORMAL", "NO", 1, "ID", "ASC", None),
        (1, "APP", "T_IDX", "APP", "T", "NONUNIQUE", "FUNCTION-BASED NORMAL", None, 1, "BF", "ASC", None),
        (1, "APP", "T_IDX", "APP", "T", "NONUNIQUE", "FUNCTION-BASED NORMAL", None, 2, "SYS_NC1$", "DESC", '"BD"'),
        (1, "APP", "T_IDX", "APP", "T", "NONUNIQUE", "FUNCTION-BASED NORMAL", None, 3, "SYS_NC2$", "ASC", 'EXTRACT(DAY FROM "D")'),
        (1, "APP", "T_LOB", "APP", "T", "UNIQUE", "LOB", "NO", 1, "L", "ASC", None),
        (1, "APP", "T_GONE", "APP", "T", "UNIQUE", "NORMAL", "YES", 1, "G", "ASC", None),
        (1, "APP", "MV_IDX", "APP", "MV", "NONUNIQUE", "NORMAL", "NO", 1, "X", "ASC", None),
        (1, "APP", "S_IDX", "SYS", "S", "NONUNIQUE", "NORMAL", "NO", 1, "X", "ASC", None),
    ], "source_id long, owner string, index_name string, table_owner string, table_name string, uniqueness string, "
       "index_type string, dropped string, column_position int, column_name string, descend string, column_expression string"))
    assert rows(C.index_columns(entries)) == [
        (1, "APP", "T", "T_IDX", 1, False, False, "BF"),
        (1, "APP", "T", "T_IDX", 2, True, False, "BD"),
        (1, "APP", "T", "T_IDX", 3, False, True, 'EXTRACT(DAY FROM "D")'),
    ]
    assert rows(C.indexes(entries)) == [(1, "APP", "T", "T_IDX", False, None)]


def test_trigger_rows_and_normalised_triggers(spark):
    s = snapshot(spark)
    s.source = spark.createDataFrame([
        (1, "OPS", "TRG1", "TRIGGER", 2, "END;"), (1, "OPS", "TRG1", "TRIGGER", 1, "BEGIN NULL; "), (1, "APP", "TRG1", "FUNCTION", 1, "x"),
    ], "source_id long, owner string, name string, type string, line int, text string")
    trig = spark.createDataFrame([
        (1, "OPS", "APP", "T", "TRG1", "BEFORE EACH ROW", "TABLE", "ENABLED", "NO"),
        (1, "APP", "APP", "V", "TRG2", "INSTEAD OF", "VIEW", "ENABLED", "NO"),
        (1, "APP", "APP", "T", "TRG3", "AFTER STATEMENT", "TABLE", "DISABLED", "NO"),
        (1, "APP", "APP", "T", "TRG4", "COMPOUND", "TABLE", "ENABLED", "NO"),
        (1, "APP", "SYS", "T", "TRG5", "AFTER STATEMENT", "TABLE", "ENABLED", "NO"),
        (1, "APP", "APP", "T", "TRG6", "AFTER STATEMENT", "TABLE", "ENABLED", "FORWARD"),
        (1, "APP", None, None, "TRG7", "AFTER STATEMENT", "SCHEMA", "ENABLED", "NO"),
    ], "source_id long, owner string, table_owner string, table_name string, trigger_name string, trigger_type string, "
       "base_object_type string, status string, crossedition string").selectExpr(
        "*", "'INSERT' AS triggering_event", "string(null) AS when_clause", "'REFERENCING NEW AS NEW' AS referencing_names")
    got = {r.trigger_name: (r.trigger_type, r.for_each_row, r.trigger_body) for r in C.triggers(C.trigger_rows(s, trig)).collect()}
    assert got == {"TRG1": ("BEFORE", True, "BEGIN NULL; END;"), "TRG2": ("INSTEAD OF", False, None)}
