"""End-to-end CLI tests, from the initial store load through maintenance."""

from __future__ import annotations

import json
import logging
import shlex

import pytest

from specimill import cli
from specimill.session import catalog_settings
from specimill.sources.keyed_table import KeyedTable
from specimill.sources.pairs import read_pairs
from specimill.sources.stores import ObjectStore, SearchIndex
from tests.brute_force.basics import LOAD_TIME, PREFIX, key_of
from tests.helpers import as_dict, to_local_path, parquet_files


@pytest.fixture
def run(spark, work, tmp_path):
    """Run CLI commands with {data} as the edge-case table folder and {out} as an empty folder."""

    def run(*lines):
        for line in lines:
            cli.main(shlex.split(line.format(data=work.database, out=tmp_path)))

    yield run
    logging.getLogger("specimill").setLevel(logging.NOTSET)


@pytest.fixture
def write_config(tmp_path):
    def write_config(name, **settings):
        (tmp_path / name).write_text(json.dumps(settings, default=str))

    return write_config


@pytest.mark.parametrize(
    "line",
    [
        "",
        "no-such-command",
        "generate-pairs --source-database db",
        "generate-pairs --source-database db --target-folder out --unknown 1",
        "generate-pairs --source db --target-folder out",
        "index-pairs --index index",
        "generate-cells --source-folder pairs --regions three --output-folder out",
    ],
)
def test_unknown_or_missing_options_fail(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "settings", [{"store": "s"}, {"archives": "a", "colour": "red"}]
)
def test_unknown_or_missing_settings_fail(run, write_config, settings):
    write_config("import.json", **settings)
    with pytest.raises(ValueError, match="not a valid configuration"):
        run("import-archives --config {out}/import.json")


def test_staged_load_from_catalog_database(
    spark, work, odd, run, tmp_path, capsys, caplog
):
    spark.sql("CREATE DATABASE museum")
    work.table("occurrences").write.saveAsTable("museum.occurrences")
    ids = {
        f"{PREFIX}{row.recordid}"
        for row in odd.specimen_rows
        if row.recordid is not None
    }
    run(
        "create-store --store {out}/store",
        "create-index --index {out}/index",
        "generate-pairs --source-database museum --target-folder {out}/pairs --time-ms 5",
        "index-pairs --source-folder {out}/pairs --index {out}/index --writers 2",
        "generate-cells --source-folder {out}/pairs --regions 3 --output-folder {out}/cells",
        "bulk-load --cell-folder {out}/cells --store {out}/store",
        "get --store {out}/store --object-id " + min(ids),
    )
    stored = as_dict(ObjectStore(spark, f"{tmp_path}/store").read())
    indexed = as_dict(SearchIndex(spark, f"{tmp_path}/index").read())
    assert stored.keys() == set(map(key_of, ids)) and indexed.keys() == ids
    for object_id in ids:
        content = json.loads(stored[key_of(object_id)])["content"]
        document = json.loads(indexed[object_id])
        assert [content.get("scientificName")] == document.get(
            "/scientificName", [None]
        )
    assert json.loads(capsys.readouterr().out)["metadata"]["txnId"] == 5000
    null_key_count = sum(row.recordid is None for row in odd.specimen_rows)
    assert (
        f"Set aside {null_key_count} specimens in {tmp_path}/pairs-quarantine"
        in caplog.messages
    )


def test_audit_is_clean_after_backfill_and_maintenance(
    spark, odd, run, write_config, tmp_path
):
    folders = {name: tmp_path / name for name in ("store", "index", "work_folder")}
    write_config("load.json", source_database=odd.folder, recreate=True, **folders)
    table_args = "--store {out}/wider --index {out}/index"
    run(
        f"run-backfill --config {{out}}/load.json --time-ms {LOAD_TIME}",
        "incremental-backfill --source-database {data} --store {out}/store"
        " --output-folder {out}/new",
        "index-increment --source-folder {out}/new --index {out}/index",
        "resalt --store {out}/store --new-store {out}/wider --salt-modulus 12",
        "repair-keys --store {out}/wider",
        "reindex " + table_args,
        f"migrate-prefix --store {{out}}/wider --old-prefixes test {PREFIX[:-1]} --new-prefix kept"
        " --output-folder {out}/mapping",
        "repair-index " + table_args,
        "withdraw-datasets --source-database {data} " + table_args,
        "compact " + table_args,
        "audit --source-database {data} --output-folder {out}/audit " + table_args,
    )
    indexed = as_dict(SearchIndex(spark, f"{tmp_path}/index").read())
    assert indexed.keys() == {
        object_id.replace(PREFIX, "kept/") for object_id in odd.current_objects
    }
    for report in ("row_keys", "links", "drift"):
        assert spark.read.parquet(f"{tmp_path}/audit/{report}").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/audit/regions").count() == 13


def test_maintenance_preserves_nested_index_fields(spark, run, tmp_path):
    def read_documents():
        return as_dict(SearchIndex(spark, f"{tmp_path}/index").read())

    table_args = "--store {out}/store --index {out}/index"
    run(
        "create-store --store {out}/store",
        "create-index --index {out}/index",
        "generate-pairs --nested --source-database {data} --target-folder {out}/pairs",
        "index-pairs --source-folder {out}/pairs --index {out}/index --writers 2",
        "generate-cells --source-folder {out}/pairs --regions 3 --output-folder {out}/cells",
        "bulk-load --cell-folder {out}/cells --store {out}/store",
        "audit --source-database {data} --output-folder {out}/audit " + table_args,
        "preview-load --source-folder {out}/pairs --store {out}/store"
        " --output-folder {out}/preview",
    )
    assert spark.read.parquet(f"{tmp_path}/audit/drift").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/preview/inconsistent").isEmpty()
    initial_docs = read_documents()
    run("repair-index " + table_args)
    assert read_documents() == initial_docs

    prefix_args = f"--old-prefixes {PREFIX[:-1]} --new-prefix new"
    run(f"migrate-prefix {prefix_args} --output-folder {{out}}/mapping {table_args}")
    media_doc_counts = [
        sum("/media/_/" in doc for doc in docs.values())
        for docs in (initial_docs, read_documents())
    ]
    assert media_doc_counts[0] == media_doc_counts[
        1
    ] > 0 and read_documents().keys().isdisjoint(initial_docs)


def test_uses_hive_metastore_only_when_configured(tmp_path, monkeypatch):
    hive_settings = {"spark.sql.catalogImplementation": "hive"}
    monkeypatch.setenv("HADOOP_CONF_DIR", str(tmp_path))
    assert catalog_settings() == {}
    # The metastore URI is a placeholder; no connection is made.
    line = "--metastore thrift://hive.example publish-table --store s --database museum"
    args = cli.build_parser().parse_args(line.split())
    assert catalog_settings(args.metastore) == hive_settings | {
        "spark.hadoop.hive.metastore.uris": "thrift://hive.example"
    }
    (tmp_path / "hive-site.xml").write_text("<configuration/>")
    assert catalog_settings() == hive_settings


@pytest.mark.parametrize(
    "line",
    [
        "sample-pairs --source-database {data} --target-folder",
        "generate-pairs --validate --nested --source-database {data} --target-folder",
        "write-bulk-actions --source-folder {data}object_pairs.parquet --output-folder",
        "apply-requests --source-database {data} --store STORE --output-folder",
        "write-id-filter --store STORE --output-folder",
        "export-public --source-database {data} --store STORE --output-folder",
        "export-archives --store STORE --terms count recordedBy --output-folder",
    ],
)
def test_command_writes_success_marker_and_cleans_up_checkpoints(
    spark, work, run, tmp_path, line
):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rows-*"))
    run(line.replace("STORE", work.store.path) + " {out}/result")
    assert (tmp_path / "result" / "_SUCCESS").exists()
    assert set(checkpoint_dir.glob("*/rows-*")) == checkpoints_before


@pytest.mark.parametrize(
    "line",
    [
        "preview-load --source-folder {data}object_pairs.parquet --store STORE",
        "run-searches --source-database {data} --index INDEX",
        "curate --source-database {data}",
    ],
)
def test_report_command_writes_one_folder_per_report(work, run, tmp_path, line):
    line = line.replace("STORE", work.store.path).replace("INDEX", work.index.path)
    run(line + " --output-folder {out}/reports")
    folders = list((tmp_path / "reports").iterdir())
    assert len(folders) >= 3 and all(map(parquet_files, folders))


def test_requests_are_applied_to_store_and_index(spark, run, tmp_path):
    table_args = "--source-database {data} --store {out}/store"
    run(
        "create-store --store {out}/store",
        "create-index --index {out}/index",
        "apply-requests --index {out}/index --output-folder {out}/outcomes "
        + table_args,
    )
    stored = as_dict(ObjectStore(spark, f"{tmp_path}/store").read())
    indexed = as_dict(SearchIndex(spark, f"{tmp_path}/index").read())
    assert stored and stored.keys() == set(map(key_of, indexed))
    run("upsert " + table_args)
    assert (
        as_dict(ObjectStore(spark, f"{tmp_path}/store").read()).keys() > stored.keys()
    )


def test_streams_can_be_chained(spark, work, run, write_config, tmp_path):
    sources = {
        "pairs": work.table_path("occurrences"),
        "store": work.table_path("occurrences"),
        "index": tmp_path / "pairs",
        "requests": work.table_path("store_requests"),
        "rates": work.table_path("store_requests"),
    }
    for name, source in sources.items():
        write_config(
            f"{name}.json", source=source, state_folder=tmp_path / "state" / name
        )
    run(
        "create-store --store {out}/store",
        "create-index --index {out}/index",
        "stream-pairs --feed {out}/pairs.json --target-folder {out}/pairs",
        "stream-to-index --feed {out}/index.json --index {out}/index",
    )
    staged_ids = {
        json.loads(pair.co)["id"]
        for pair in read_pairs(spark, f"{tmp_path}/pairs").collect()
    }
    assert (
        as_dict(SearchIndex(spark, f"{tmp_path}/index").read()).keys()
        == staged_ids
        != set()
    )
    run(
        "stream-to-store --feed {out}/store.json --store {out}/store",
        "stream-requests --feed {out}/requests.json --store {out}/store --index {out}/index",
        "stream-rates --feed {out}/rates.json --store {out}/store --rate-table {out}/rates",
    )
    indexed = as_dict(SearchIndex(spark, f"{tmp_path}/index").read())
    stored = as_dict(ObjectStore(spark, f"{tmp_path}/store").read())
    assert stored and stored.keys() <= set(map(key_of, indexed))
    assert not KeyedTable(spark, f"{tmp_path}/rates").read().isEmpty()
