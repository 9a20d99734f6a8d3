"""Files written by the sinks, including on reruns and after crashes."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PythonException

from nearloci import workspace
from nearloci.plans.exports import export_hits, export_proteins
from nearloci.plans.hit_search import merge_library
from nearloci.schemas import PROTEINS
from nearloci.session import temporary_conf
from nearloci.sinks import named_files, store
from nearloci.sinks.manifests import FolderManifests
from nearloci.sinks.store import KeyedStore
from nearloci.sinks.tables import write_table
from nearloci.sinks.tsv import write_tsv, write_tsv_files
from nearloci.sources.files import FolderFiles
from nearloci.sources.named_files import read_lines
from nearloci.sources.profiles import position_scores, read_profiles
from nearloci.sources.tables import Collection
from tests.support import (
    to_multiset,
    file_text,
    read_folder_files,
    make_df,
    run_statement,
)


def test_fasta_files_match_returned_lines(spark, awkward_folder, tmp_path):
    lines = (
        export_proteins(Collection(spark, awkward_folder).proteins, str(tmp_path))
        .orderBy("line_no")
        .collect()
    )
    genomes = {line.genome for line in lines}
    expected = {
        genome: "".join(
            f"{line.line_text}\n" for line in lines if line.genome == genome
        )
        for genome in genomes
    }
    assert {
        unquote(name)[:-4]: text
        for name, text in read_folder_files(tmp_path / "proteins").items()
    } == expected
    assert (tmp_path / "proteins/a b+c.faa").exists()


def test_rerun_retires_stale_files_and_preserves_unmanaged_files(spark, tmp_path):
    export_proteins(
        make_df(spark, [("old", "p_1", "MK"), ("both", "p_1", "MK")], PROTEINS),
        str(tmp_path),
    )
    (tmp_path / "proteins/theirs.faa").write_text("keep")
    lines = export_proteins(
        make_df(spark, [("both", "p_2", None)], PROTEINS), str(tmp_path)
    )
    assert to_multiset(lines) == to_multiset([("both", 1, ">p_2")])
    assert read_folder_files(tmp_path / "proteins") == {
        "both.faa": ">p_2\n",
        "theirs.faa": "keep",
    }
    assert [
        file.read_text() for file in tmp_path.glob("_retired/*/proteins/old.faa")
    ] == [">p_1\nMK\n"]

    # Once a file is retired, the library no longer manages that file name.
    (tmp_path / "proteins/old.faa").write_text("keep too")
    assert export_proteins(make_df(spark, [], PROTEINS), str(tmp_path)).isEmpty()
    assert read_folder_files(tmp_path / "proteins") == {
        "old.faa": "keep too",
        "theirs.faa": "keep",
    }


def test_next_export_retires_files_from_crashed_export(spark, tmp_path, monkeypatch):
    def export(genome):
        export_proteins(make_df(spark, [(genome, "p_1", "")], PROTEINS), str(tmp_path))

    export("first")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FolderManifests, "commit")
        export("stopped")
    assert len(read_folder_files(tmp_path / "proteins")) == 2
    export("last")
    assert list(read_folder_files(tmp_path / "proteins")) == ["last.faa"]


@pytest.mark.parametrize("n_rows", [1, 600], ids=["one part", "several parts"])
@pytest.mark.parametrize(
    "harm", [Path.unlink, lambda part: part.write_text("i")], ids=["lost", "cut short"]
)
def test_missing_or_truncated_part_fails_despite_existing_file_of_same_size(
    spark, tmp_path, monkeypatch, n_rows, harm
):
    def write(letter):
        df = spark.range(n_rows, numPartitions=3).selectExpr(
            "'f' AS file_name", "id", f"'{letter}' AS letter"
        )
        with temporary_conf(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            write_tsv_files(df, f"{tmp_path}/out", ["letter"], ["id"])

    def materialize_and_corrupt(parts_df):
        materialized_df = workspace.materialize(parts_df)
        harm(Path(materialized_df.first().part))
        return materialized_df

    write("a")
    monkeypatch.setattr(named_files, "materialize", materialize_and_corrupt)
    with pytest.raises(PythonException, match="was lost or damaged"):
        write("b")
    assert read_folder_files(tmp_path / "out") == {"f": "letter\n" + "a\n" * n_rows}


def test_table_can_switch_between_folder_and_single_file(spark, tmp_path):
    write_tsv(spark.range(2), f"{tmp_path}/out.tsv")
    write_tsv(spark.range(0), f"{tmp_path}/out.tsv", single_file=True)
    assert (tmp_path / "out.tsv").read_text() == "id\n"
    assert [file_text(folder) for folder in tmp_path.glob("_retired/*/out.tsv")] == [
        "id\n0\n1\n"
    ]
    write_tsv(spark.range(1), f"{tmp_path}/out.tsv")
    assert (
        file_text(tmp_path / "out.tsv") == "id\n0\n"
        and len(list(tmp_path.glob("_retired/*/out.tsv"))) == 2
    )


@pytest.mark.parametrize("write", [write_table, write_tsv])
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, write):
    write(spark.range(3), f"{tmp_path}/out")
    original_files = {file: file.read_bytes() for file in tmp_path.glob("out/*")}
    with pytest.raises(Exception, match="made-up failure"):
        write(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('made-up failure')) AS id"
            ),
            f"{tmp_path}/out",
        )
    assert (
        {file: file.read_bytes() for file in tmp_path.glob("out/*")}
        == original_files
        != {}
    )
    assert not (tmp_path / "_retired").exists()


def test_write_table_can_overwrite_its_own_source(spark, tmp_path):
    source_df = write_table(spark.range(3), f"{tmp_path}/out")
    assert to_multiset(
        write_table(source_df.where("id > 0"), f"{tmp_path}/out")
    ) == to_multiset([(1,), (2,)])
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == ["_retired", "out"]


def test_single_file_output_preserves_file_name_column(spark, tmp_path):
    write_tsv(
        make_df(spark, [("b",), ("a",)], "file_name string"),
        f"{tmp_path}/out",
        ["file_name"],
        single_file=True,
    )
    assert (tmp_path / "out").read_text() == "file_name\na\nb\n"


def test_glob_characters_in_output_path_are_treated_literally(spark, tmp_path):
    for i, name in enumerate(["run 1", "run [1]", "run*", "run {1,2}"]):
        assert to_multiset(
            write_table(spark.range(i, i + 1), f"{tmp_path}/{name}/table")
        ) == to_multiset([(i,)])


def test_file_name_escaping_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    genomes = ["", "..", "../up", "_x", "a/b", "a%2Fb", "a\nb"]
    lines = export_proteins(
        make_df(spark, [(genome, "p", "") for genome in genomes], PROTEINS),
        str(tmp_path),
    )
    assert to_multiset(lines) == to_multiset((genome, 1, ">p") for genome in genomes)
    assert len(
        [
            name
            for name in read_folder_files(tmp_path / "proteins")
            if name[0] not in "._"
        ]
    ) == len(genomes)


def test_large_file_is_staged_in_parts_and_concatenated(
    spark, tmp_path, tiny_limits, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(workspace.materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(named_files, "materialize", materialize_spy)
    df = (
        spark.range(600)
        .selectExpr("IF(id < 5, string(id), 'large') AS file_name", "id")
        .repartition(3)
    )
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        file_names = write_tsv_files(
            df,
            f"{tmp_path}/out",
            ["id"],
            ["id"],
            make_df(spark, [("none",)], "file_name string"),
        )
    assert materialized_dfs[0].where("file_name = 'large'").count() > 2
    expected = {
        "large": ["id", *map(str, range(5, 600))],
        "none": ["id"],
        **{str(n): ["id", str(n)] for n in range(5)},
    }
    assert {
        name: text.split() for name, text in read_folder_files(tmp_path / "out").items()
    } == expected
    assert to_multiset(read_lines(file_names, f"{tmp_path}/out")) == to_multiset(
        (name, *line)
        for name, lines in expected.items()
        for line in enumerate(lines, 1)
    )


def test_sorted_part_files_share_a_single_header(spark, tmp_path):
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_tsv(spark.range(600).repartition(3), f"{tmp_path}/out", ["id"])
    assert file_text(tmp_path / "out").split() == ["id", *map(str, range(600))]
    assert len(list(tmp_path.glob("out/part-*"))) > 2


def test_hits_can_be_merged_into_a_single_file(spark, awkward_folder, tmp_path):
    merged = export_hits(
        Collection(spark, awkward_folder).raw_hits, str(tmp_path), merged=True
    )
    assert to_multiset(merged.fillna({"genome": ""})) == to_multiset(
        run_statement(awkward_folder, "tsv_sink")
    )
    (part,) = tmp_path.glob("merged/*")
    header = part.read_text().split("\t")
    assert (header[0], header[5], header[8], header[11]) == (
        "genome",
        "full_E-value",
        "dom_E-value",
        "exp",
    )


def test_non_ascii_file_names_round_trip(spark, awkward_folder, tmp_path):
    exported = export_hits(Collection(spark, awkward_folder).raw_hits, str(tmp_path))
    assert to_multiset(exported) == to_multiset(
        run_statement(awkward_folder, "tsv_sink")
    )
    listed_names = {
        Path(path).name
        for path, _ in FolderFiles(spark, str(tmp_path)).listing.collect()
    }
    assert (
        "étang.tsv" in listed_names == set(read_folder_files(tmp_path / "hit_tables"))
    )


def test_unmanaged_folder_is_never_overwritten(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), f"{tmp_path}/out")
    assert (tmp_path / "out/notes.txt").read_text() == "keep"


def test_merged_library_round_trips(spark, awkward_folder, tmp_path):
    merged = merge_library(
        Collection(spark, awkward_folder).profile_files, str(tmp_path)
    )
    reloaded = read_profiles(FolderFiles(spark, f"{tmp_path}/library.hmm"))
    assert to_multiset(position_scores(reloaded)) == to_multiset(
        position_scores(merged)
    )


def make_key_value_df(spark, rows):
    return make_df(spark, rows, "key string, value int")


@pytest.mark.parametrize("n_buckets", [1, 3])
def test_replace_overwrites_keys_even_without_new_rows(spark, tmp_path, n_buckets):
    table = KeyedStore(spark, str(tmp_path), ["key"], n_buckets)
    table.replace(
        make_key_value_df(spark, [("a", 1), ("b", 1), ("c", 1)]),
        rows=make_key_value_df(spark, [("a", 1), ("b", 2), ("c", 3)] * 2),
    )
    table.replace(
        make_key_value_df(spark, [("a", 2), ("b", 2)]),
        rows=make_key_value_df(spark, [("a", 9)]),
    )
    reopened = KeyedStore(spark, str(tmp_path), ["key"])
    assert to_multiset(reopened.read("rows")) == to_multiset(
        [("a", 9), ("c", 3), ("c", 3)]
    )
    assert to_multiset(reopened.entries()) == to_multiset(
        [("a", 2), ("b", 2), ("c", 1)]
    )


def test_uncommitted_transaction_is_not_visible(spark, tmp_path):
    table = KeyedStore(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, [("a", 1)]))
    uncommitted_df = table.begin("lost").write_entries(
        make_key_value_df(spark, [("a", 2)])
    )
    assert not table.has("lost")
    assert [
        to_multiset(entries)
        for entries in table.abandoned_entries(uncommitted_df.schema)
    ] == [to_multiset([("a", 2)])]
    table.replace(make_key_value_df(spark, [("b", 3)]))
    assert to_multiset(table.entries()) == to_multiset([("a", 1), ("b", 3)])


def test_compaction_limits_folders_merged_on_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGES", 2)
    table = KeyedStore(spark, str(tmp_path), ["key"])
    for value, key in enumerate("abac"):
        table.replace(
            make_key_value_df(spark, [(key, value)]),
            f"step{value}",
            rows=make_key_value_df(spark, [(key, value)]),
        )
    assert len(table.live_folders()) == 2
    assert table.has("step0")
    assert (
        to_multiset(table.read("rows"))
        == to_multiset(table.entries())
        == to_multiset([("a", 2), ("b", 1), ("c", 3)])
    )


def test_single_key_updates_read_and_compact_only_one_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGES", 1)
    table = KeyedStore(spark, str(tmp_path), ["key"], 4)
    initial_rows = [(f"k{i}", 0) for i in range(40)]
    table.replace(
        make_key_value_df(spark, initial_rows),
        rows=make_key_value_df(spark, initial_rows),
    )
    target_bucket = f"store_bucket={table._whereabouts(make_key_value_df(spark, initial_rows[:1]))[0][0]}"

    # Temporarily corrupt the other buckets' files so that any attempt to read them fails.
    other_bucket_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != target_bucket
    }
    for file in other_bucket_files:
        file.write_text("damaged")
    for value in (1, 2):
        table.replace(
            make_key_value_df(spark, [("k0", value)]),
            rows=make_key_value_df(spark, [("k0", value)] * value),
        )
    assert to_multiset(
        table.read("rows", among=make_key_value_df(spark, initial_rows[:1]))
    ) == to_multiset([("k0", 2)] * 2)
    assert {
        file.parent.name
        for file in tmp_path.rglob("*.parquet")
        if file not in other_bucket_files
    } == {target_bucket}

    for file, content in other_bucket_files.items():
        file.write_bytes(content)
    assert len(other_bucket_files) == 6 and len(list(tmp_path.glob("changes/*"))) == 4
    assert to_multiset(table.entries()) == to_multiset([("k0", 2), *initial_rows[1:]])


def test_bucket_count_scales_with_size_and_cross_bucket_lookup_scans_few_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 150_000)
    monkeypatch.setattr(store, "ROW_GROUP_BYTES", 4_000)
    df = workspace.materialize(
        spark.range(200_000).selectExpr("string(id % 5000) AS key", "int(id) AS value")
    )
    table = KeyedStore(spark, str(tmp_path), ["key"])
    table.size_for(df)
    table.replace(df.select("key").distinct(), rows=df)
    assert table.n_buckets > store.MIN_BUCKETS

    with temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = table.read(
            "rows",
            among=make_key_value_df(spark, [(str(i * 97), 0) for i in range(40)]),
        )
        assert len(result_df.collect()) == 40 * 40
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000
