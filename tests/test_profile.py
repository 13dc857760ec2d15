"""Row-count reconciliation between two copies of a set of tables."""

from __future__ import annotations

from strata.operators.profile import reconcile_counts, table_counts


def test_reconcile_counts_keeps_one_sided_tables(spark):
    # Made-up tables: "a" matches, "b" differs, "c" is built but never served, "d" is served only.
    one = spark.range(3)
    built = table_counts({"a": one, "b": one, "c": one}, "built_rows")
    served = table_counts({"a": one, "b": spark.range(2), "d": one}, "served_rows")
    assert reconcile_counts(built, served).columns == ["table_name", "built_rows", "served_rows", "counts_match"]
    rows = {tuple(r) for r in reconcile_counts(built, served).collect()}
    assert rows == {("a", 3, 3, True), ("b", 3, 2, False), ("c", 3, None, False), ("d", None, 3, False)}
