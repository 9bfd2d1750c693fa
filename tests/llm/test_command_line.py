import runpy

from kitstock.sources.store import Store
from tests.llm.corpus import SAMPLE
from tests.support import assert_rows_equal, get_data_folder


def test_cli_passes_options_to_corpus_job(spark, tmp_path, monkeypatch):
    options = [
        "--source",
        get_data_folder(SAMPLE),
        "--shards",
        "2",
        "--save",
        str(tmp_path),
        "--show",
        "0",
    ]
    monkeypatch.setattr("sys.argv", ["kitstock", "shard_assignments", *options])
    runpy.run_module("kitstock.llm", run_name="__main__")
    assert_rows_equal(
        Store(spark, str(tmp_path))
        .read("shard_assignments")
        .select("shard")
        .distinct(),
        [(0,), (1,)],
    )
