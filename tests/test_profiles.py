"""Tests for profiling tables whose column types and names differ from those of the raw tables."""

from tallyard.operators.prepare import profile_columns

# Column names deliberately collide with the profiler's internal columns. The two IDs are equal if cast to double.
MIXED_TYPES_SQL = """
    SELECT * FROM VALUES
        (9007199254740992L, double('NaN'), '', array(1, NULL), true, 0.0D),
        (9007199254740992L, double('NaN'), '', array(1, NULL), true, -0.0D),
        (9007199254740993L, NULL, ' ', array(1), NULL, 0.0D),
        (NULL, 1.5D, NULL, NULL, NULL, 0.0D)
    AS mixed(position, slot_0, is_null, stored_rows, column_name, row_count)
"""


def test_profiles_each_column_in_its_native_type(large_spark):
    assert sorted(profile_columns(large_spark.sql(MIXED_TYPES_SQL)).collect()) == [
        ("column_name", 4, 1, 2, 0.5, 1),
        ("is_null", 4, 1, 1, 0.25, 2),
        ("position", 4, 1, 1, 0.25, 2),
        ("row_count", 4, 1, 0, 0.0, 1),
        ("slot_0", 4, 1, 1, 0.25, 2),
        ("stored_rows", 4, 1, 1, 0.25, 2),
    ]


def test_empty_table_profile_lists_all_columns(spark):
    empty_df = spark.sql(MIXED_TYPES_SQL).limit(0)
    assert sorted(profile_columns(empty_df).collect()) == [
        (name, 0, 0, 0, None, 0) for name in sorted(empty_df.columns)
    ]
