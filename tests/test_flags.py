"""Tests for SparseFlag, which stores a boolean column as a majority value per group plus exceptions."""

from yearbook.plans.flags import SparseFlag
from yearbook.sources.local import create_local_df

GROUPS = {"all": "111", "none": "000", "most": "1101", "few": "0010", "tied": "01"}


def test_restores_all_flags_with_only_minority_rows_as_exceptions(spark):
    rows = [
        (name, position, bit == "1")
        for name, bits in GROUPS.items()
        for position, bit in enumerate(bits)
    ] * 2
    df = create_local_df(spark, rows, "name STRING, place INT, is_set BOOLEAN")
    flag = SparseFlag.of(df, "is_set", ["name"], ["name", "place"])
    assert sorted(map(tuple, flag.restore(df.drop("is_set")).collect())) == sorted(rows)
    assert sorted(map(tuple, flag.exceptions.collect())) == [
        ("few", 2),
        ("most", 2),
        ("tied", 1),
    ]
    assert {row.name for row in flag.flagged_groups().collect()} == set(GROUPS) - {
        "none"
    }
