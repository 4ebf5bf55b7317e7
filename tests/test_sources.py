"""Tests for readers, writers and table storage. IDs and malformed files are synthetic."""

import csv
import gzip
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index
from firmscope.plans.lists import audit_key_columns
from firmscope.sources import id_lists
from firmscope.sources.tables import (
    SchemaError,
    read_with_schema,
    read_registry,
    table_path,
    cast_money_to_decimal,
)
from firmscope.storage.files import check_no_overlap
from firmscope.storage.provenance import fingerprint
from firmscope.storage.scratch import (
    drop_materialized,
    held_briefly,
    materialize,
    get_checkpoint_dir,
)
from firmscope.storage.sinks import write_table
from firmscope.storage.versions import VersionedTable
from tests.support import collect_multiset, collect_by_key, make_id, punctuated

A, B, C = make_id(1), make_id(2), make_id(3)

DOWNLOAD_CASES = {
    "first_key_wins.csv": (
        f"Nome;Nº CNPJ;cnpj_raiz\nx;{punctuated(A)};{B}\ny;{A};\n",
        {A},
    ),
    "commas.csv": (f'nome,cnpj\r\n"Sol, ""Lua""",{A}\r\n\r\nz,{B[1:]}\r\nz,0{B}', {A}),
    "ragged.csv": (f"cnpj;ano\n{A}\n{B};2020;extra\n{C};2020;\n", {A}),
    "marked.csv": (f'\N{BYTE ORDER MARK}"a,b",ÇNPJ\n1,{B}\n', {B}),
    "id_in_header.csv": (f"cnpj {A}\n{B}\n", {B}),
    "header_only.csv": ("cnpj\n", set()),
    "keyless.csv": (f"documento\n{A}\n", set()),
}


def file_name():
    return substring_index("file_name", "/", -1).alias("file")


@pytest.mark.parametrize("by_line", [False, True])
def test_csv_layout_is_detected_per_file(spark, tmp_path, caplog, by_line):
    for name, (text, _) in DOWNLOAD_CASES.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(f"cnpj\n{C}\n".encode()))
    downloads = id_lists.read_csv_files(
        spark, str(tmp_path), one_record_per_line=by_line
    )
    entries_df = downloads.entries().select(file_name(), "cnpj")
    expected = [
        (name, cnpj) for name, (_, ids) in DOWNLOAD_CASES.items() for cnpj in ids
    ]
    assert collect_multiset(entries_df) == dict.fromkeys(
        [*expected, ("packed.csv.gz", C)], 1
    )
    assert (
        len(caplog.messages) == 1 and "keyless.csv has no column" in caplog.messages[0]
    )


def test_csv_header_applies_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    path = tmp_path / "long.csv"
    path.write_text("nome;cnpj\n" + "".join(f"cnpj;{make_id(i)}\n" for i in range(500)))
    downloads = id_lists.read_csv_files(spark, str(path), one_record_per_line=True)
    assert downloads.records.rdd.getNumPartitions() > 5
    assert tuple(downloads.load_report().first())[1:] == (";", 2, 500, 0, 0, 500)


@pytest.mark.parametrize(("delimiter", "ending"), [(";", "\n"), (",", "\r\n")])
def test_csv_writer_output_round_trips(spark, tmp_path, delimiter, ending):
    rng = random.Random(4)
    path = tmp_path / "lista {1} [50%].csv"
    remarks = [
        "",
        "x",
        'a "b"',
        f"sucessora de\n{delimiter}{C}",
        "\r\n\n",
        "long " * 300,
        "\\",
    ]
    records = [
        [
            rng.choice(remarks),
            make_id(rng.randrange(10, 99)),
            *rng.choices(remarks, k=n_extra),
        ]
        for n_extra in rng.choices(range(4), k=5000)
    ]
    with path.open("w", newline="") as file:
        writer = csv.writer(file, delimiter=delimiter, lineterminator=ending)
        writer.writerows([[], [], ["obs", "Nº do\nCNPJ", "ano"]])
        for record in records:
            writer.writerows([record, *[[]] * rng.randrange(2)])
    downloads = id_lists.read_csv_files(spark, str(tmp_path))
    expected = Counter(record[1] for record in records if len(record) <= 3)
    assert collect_by_key(downloads.entries(), "cnpj", "n_records") == expected
    assert downloads.layouts.first().key_column == "Nº do\nCNPJ"


def test_line_reader_warns_on_multiline_records(spark, tmp_path, caplog):
    (tmp_path / "torn.csv").write_text(f'cnpj;obs\n{A};"sucessora de\n{B}"\n')
    id_lists.read_csv_files(spark, str(tmp_path), one_record_per_line=True)
    assert "torn.csv has 2 lines with unbalanced quotes" in caplog.text


def test_key_audit_flags_column_with_more_valid_ids(spark, tmp_path, caplog):
    (tmp_path / "roots.csv").write_text(
        f"cnpj_raiz;cnpj\n{A[:8]};{A}\n{B[:8]};{B}\n;{B}\n"
    )
    audit_df = audit_key_columns(spark, str(tmp_path)).drop("file_name")
    assert set(collect_multiset(audit_df)) == {
        (1, "cnpj_raiz", True, 0, False),
        (2, "cnpj", False, 2, True),
    }
    assert "roots.csv has more valid IDs in ['cnpj']" in caplog.text


def test_record_without_valid_id_falls_back_to_name(spark, tmp_path):
    path = tmp_path / "patents.csv"
    path.write_text(f'Depositante;cnpj\nSol;{A}\n"Lua; ""Mar""";n/d\n')
    entries_df = id_lists.read_csv_files(
        spark, str(path), name_hint="depositante"
    ).entries()
    assert collect_multiset(entries_df, "cnpj", "nome") == {
        (A, None): 1,
        (None, 'Lua; "Mar"'): 1,
    }


def test_read_id_list_returns_empty_when_path_is_none(spark):
    ids_df = id_lists.read_id_list(spark, None)
    assert (ids_df.columns, ids_df.count()) == (["cnpj"], 0)


def test_read_registry_rejects_missing_or_mistyped_columns(spark, table, tmp_path):
    invalid_df = table("establishments", {"cnpj": A}).withColumn(
        "cnpj", col("cnpj").cast("long")
    )
    write_table(invalid_df.drop("porte"), str(tmp_path / "registry"))
    with pytest.raises(
        SchemaError, match="cnpj is bigint instead of string; porte is missing"
    ):
        read_registry(spark, str(tmp_path / "registry"))


def test_schema_mismatch_raises_instead_of_reading_nulls(spark, empty):
    with pytest.raises(
        SchemaError, match="does not hold debt_entries: no column inscricao_id"
    ):
        read_with_schema(spark, "debt_entries", table_path(empty, "list_entries"))


def test_float_amounts_are_accepted_and_summed_exactly(spark, table, tmp_path):
    float_df = table("establishments", {}, {}, {}).withColumns(
        dict.fromkeys(["capital_social", "divida"], lit(0.1))
    )
    write_table(float_df, str(tmp_path / "registry"))
    decimal_df = cast_money_to_decimal(read_registry(spark, str(tmp_path / "registry")))
    assert decimal_df.agg(F.sum("divida")).first()[0] == Decimal("0.30")


def test_partitioned_table_round_trips(table, tmp_path):
    df = table("establishments", {"cnpj": A, "cnae_principal": "0111301"}, {"cnpj": B})
    stored_df = write_table(
        df, str(tmp_path / "registry"), partition_by=["cnae_principal"]
    )
    assert collect_multiset(stored_df) == collect_multiset(df)


@pytest.mark.parametrize(
    "output", ["data", "data/in", "data/in/", "data/in/out", "data/x/../in"]
)
def test_overlapping_input_and_output_paths_are_rejected(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps"):
        check_no_overlap(spark, f"file://{tmp_path}/{output}", [f"{tmp_path}/data/in"])
    check_no_overlap(spark, f"{tmp_path}/data/in2", [f"{tmp_path}/data/in"])


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    stored_df = write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(FileExistsError):
        write_table(stored_df.limit(1), str(tmp_path / "table"))
    assert stored_df.count() == 3


def test_failed_publish_preserves_live_and_backup_versions(spark, tmp_path):
    versions = VersionedTable(spark, str(tmp_path))
    versions.publish(spark.range(1), "2023")
    versions.publish(spark.range(2), "2024")
    failing_df = spark.range(8).withColumn(
        "id", expr("if(id < 7, id, raise_error('lost'))")
    )
    with pytest.raises(PySparkException):
        versions.publish(failing_df, "2025")
    assert (versions.live().count(), versions.backup().count()) == (2, 1)
    assert versions.releases() == ["2023", "2024"]
    for _ in range(2):
        versions.publish(spark.range(3), "2025")
    with pytest.raises(ValueError, match="other inputs"):
        versions.publish(spark.range(1, 4), "2025")
    assert versions.releases() == ["2023", "2024", "2025"]
    assert (versions.live().count(), versions.backup().count()) == (3, 2)


def test_publish_succeeds_after_old_versions_expire(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path / "000007-2024"))
    versions = VersionedTable(spark, str(tmp_path))
    versions.publish(spark.range(2), "2025")
    assert versions.releases() == ["2024", "2025"]


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3).withColumn("double", col("id") * 2))
    assert collect_by_key(df, "id", "double") == {0: 0, 1: 2, 2: 4}
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_temporary_materialization_is_deleted_on_exit(spark):
    with held_briefly(spark.range(3), spark) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists()
    assert not data_file.exists()


def test_drop_materialized_rejects_non_scratch_table(spark, tmp_path):
    with pytest.raises(ValueError):
        drop_materialized(write_table(spark.range(3), str(tmp_path / "table")))
    assert (tmp_path / "table").exists()


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(spark.createDataFrame(rows, "a int, b int").coalesce(2))

    rows = (1, None), (2, 3)
    assert fingerprint_rows(*rows) == fingerprint_rows(*reversed(rows))
    assert (
        len(
            {
                fingerprint_rows(*rows),
                fingerprint_rows((None, 1), (2, 3)),
                fingerprint_rows(*rows, (2, 3)),
            }
        )
        == 3
    )


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes ``get_checkpoint_dir`` uses."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    assert (
        get_checkpoint_dir(
            make_stub_session(master, {"spark.checkpoint.dir": "hdfs:/c"})
        )
        == "hdfs:/c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_local_session_creates_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    assert {get_checkpoint_dir(session), get_checkpoint_dir(session)} == set(
        map(str, tmp_path.iterdir())
    )
    assert len(list(tmp_path.iterdir())) == 1
