"""Tests for publishing settings drafts and validating settings when jobs load them."""

import pytest

from tests.support.stores import get_file_mtimes
from tests.support.tables import (
    append_table_file,
    make_timestamp,
    make_fact,
    collect_by_key,
    make_ledger_row,
    get_values,
    make_registry_entry,
    make_setting_rows,
    write_tables,
)
from yearbook.errors import ConfigurationError, FormulaError
from yearbook.jobs.marts import export_marts, publish_gold
from yearbook.jobs.settings import publish_settings
from yearbook.jobs.upkeep import relabel_warehouse
from yearbook.sources.settings import SettingsStore
from yearbook.sources.tables import Tables

GROUP = {"group_key": "близкие", "name_ru": "Имя", "countries": [" aaa"]}
STORED_TABLES = {
    "etl_run": [make_ledger_row()],
    "fact_observation": [make_fact("OUT", "AAA", 2000, 1.0)],
}


def draft(draft_id, hours, alias, **overrides):
    entries = [make_registry_entry(alias, "OUT", "target", enabled=None)]
    return {
        "draft_id": draft_id,
        "saved_at": make_timestamp(hours),
        "registry_entries": entries,
        "group_entries": [GROUP],
    } | overrides


def test_latest_valid_draft_becomes_current_settings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **STORED_TABLES,
        indicator_registry=[make_registry_entry("given", "OUT", "target")],
        country_groups=[{"group_key": "given", "name_ru": "Имя", "countries": ["AAA"]}],
        settings_drafts=[
            draft(1, 9, "Bad Name"),
            draft(2, 9, "none", registry_entries=None),
        ],
    )
    assert {
        row.outcome for row in publish_settings(spark, data_dir, data_dir).collect()
    } == {"refused"}
    assert Tables(spark, data_dir)["indicator_registry"].first().alias == "given"

    setting_rows = make_setting_rows(
        ("column_alias", "2:OUT", " size\n"), ("derived_metric", "twice", "size * 2")
    )
    labels = [
        {"country_code": code, "country_label": "Имя"} for code in ("\taaa ", "ZZZ")
    ]
    untrimmed_draft = draft(
        5, 2, "newest", mart_entries=setting_rows, label_entries=labels
    )
    append_table_file(
        data_dir,
        "settings_drafts",
        [draft(9, 1, "older"), untrimmed_draft, draft(4, 2, "tied")],
    )
    rows = collect_by_key(publish_settings(spark, data_dir, data_dir), "draft_id")
    columns = (
        "outcome",
        "errors",
        "warnings",
        "registry_rows",
        "mart_rows",
        "label_rows",
        "group_rows",
        "target_alias",
    )
    assert {draft_id: get_values(row, *columns) for draft_id, row in rows.items()} == {
        **dict.fromkeys([1, 2], ("refused", 1, 0, 0, 0, 0, 0, None)),
        4: ("superseded", 0, 0, 1, 0, 0, 1, "tied"),
        5: ("current", 0, 1, 1, 2, 2, 1, "newest"),
        9: ("superseded", 0, 0, 1, 0, 0, 1, "older"),
    }
    findings = collect_by_key(
        SettingsStore(spark, f"{data_dir}/settings").findings(), "draft_id", "problem"
    )
    assert set(findings) == {(1, "bad_alias"), (2, "not_exactly_one"), (5, "no_facts")}

    tables = Tables(spark, data_dir)
    assert set(collect_by_key(tables["indicator_registry"], "alias", "enabled")) == {
        ("newest", True)
    }
    assert set(collect_by_key(tables["mart_settings"], "line_no", "content")) == {
        (1, "size"),
        (2, "size * 2"),
    }
    assert set(collect_by_key(tables["country_labels"], "country_code")) == {
        "AAA",
        "ZZZ",
    }
    assert tables["country_groups"].select("group_key", "countries").collect() == [
        ("близкие", ["AAA"])
    ]

    mtimes_before = get_file_mtimes(tmp_path / "settings")
    assert (
        collect_by_key(publish_settings(spark, data_dir, data_dir), "draft_id") == rows
    )
    assert get_file_mtimes(tmp_path / "settings") == mtimes_before


def test_rejects_only_drafts_that_violate_validation_rules(spark, tmp_path):
    def with_entry(**fields):
        return {
            "registry_entries": [
                make_registry_entry("output", "OUT", "target") | fields
            ]
        }

    invalid_cases = [
        *[
            with_entry(alias=" output"),
            with_entry(code="OUT-1"),
            with_entry(unit=""),
            with_entry(name_ru=""),
            with_entry(source_id=0),
        ],
        *[
            {"group_entries": groups}
            for groups in (None, [], [GROUP | {"group_key": "Близкие"}], [GROUP] * 2)
        ],
        {"group_entries": [GROUP | {"countries": ["AAA", "aaa "]}]},
        {"label_entries": [{"country_code": "AAA"}]},
        {"mart_entries": make_setting_rows(("column_alias", None, "size"))},
        {
            "mart_entries": make_setting_rows(
                ("selector", None, "OUT"), ("selector", " ", "OUT")
            )
        },
    ]
    valid_cases = [
        with_entry(name_ru=" ", display_unit=" "),
        {"label_entries": [{"country_code": "a1", "country_label": ""}]},
        {"mart_entries": make_setting_rows(("selector", None, None))},
    ]
    drafts = [
        draft(draft_id, 0, "output", **overrides)
        for draft_id, overrides in enumerate(invalid_cases + valid_cases)
    ]
    rows = sorted(
        publish_settings(
            spark, write_tables(tmp_path, **STORED_TABLES, settings_drafts=drafts)
        ).collect()
    )
    assert [row.outcome == "refused" for row in rows] == [True] * len(invalid_cases) + [
        False
    ] * len(valid_cases)


@pytest.mark.parametrize("job", [relabel_warehouse])
def test_duplicate_registry_key_fails_job_before_writing(spark, tmp_path, job):
    registry = [
        make_registry_entry("one", "OUT", "target"),
        make_registry_entry("other", "OUT", source_id=2),
    ]
    with pytest.raises(ConfigurationError, match="2:OUT: repeated"):
        job(
            spark,
            write_tables(tmp_path / "in", **STORED_TABLES, indicator_registry=registry),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "line", "error", "reason"),
    [
        (
            export_marts,
            ("column_alias", "2:OUT", "Two Words"),
            ConfigurationError,
            "bad_column_name",
        ),
        (
            export_marts,
            ("derived_metric", "placed", "year + latitude"),
            FormulaError,
            "latitude, year",
        ),
        (
            publish_gold,
            ("derived_metric", "run_id", "1"),
            FormulaError,
            "would overwrite",
        ),
    ],
)
def test_invalid_mart_settings_fail_export_before_writing(
    spark, tmp_path, job, line, error, reason
):
    with pytest.raises(error, match=reason):
        job(
            spark,
            write_tables(
                tmp_path / "in", **STORED_TABLES, mart_settings=make_setting_rows(line)
            ),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()
