import pytest

from kitstock import Rules
from kitstock.cli import discover_jobs, build_parser, main
from kitstock.sources.store import Store
from tests import worked_example
from tests.support import assert_rows_equal, at


def test_every_job_is_a_command_with_a_description():
    usage = build_parser().format_help()
    assert all(name in usage and job.__doc__ for name, job in discover_jobs().items())


def test_options_are_parsed_as_job_parameter_types(tmp_path):
    (tmp_path / "rules.json").write_text('{"variant_cap": 2}')
    arguments = f"feed_incremental_refresh --source in --rules {tmp_path}/rules.json --since 2025-03-04T00:00Z"
    options = build_parser().parse_args(arguments.split())
    assert (options.rules, options.since) == (Rules(variant_cap=2), at(days=1))


def test_invalid_rules_file_fails_fast(tmp_path, capsys):
    (tmp_path / "rules.json").write_text('{"cap": 2}')
    with pytest.raises(SystemExit):
        main(
            ["channel_feed", "--source", "in", "--rules", str(tmp_path / "rules.json")]
        )
    assert "Unknown rule settings: cap" in capsys.readouterr().err


def test_publishes_feed_and_saves_report(spark, shop, tmp_path, capsys):
    main(["channel_feed", "--source", shop, "--output", str(tmp_path), "--show", "0"])
    main(["orphan_stock", "--source", shop, "--save", str(tmp_path)])
    store = Store(spark, str(tmp_path))
    assert_rows_equal(store.read("channel_feed"), worked_example.EXPECTED_FEED)
    assert store.read("orphan_stock").count() == 3
    assert "legacy_part" in capsys.readouterr().out
