"""Tests for the source formats. The malformed lines and the broker address are synthetic."""

import os
import random
from collections import Counter

import pytest

from tests.support import (
    make_amendment,
    amendments,
    at,
    collect_multiset,
    cell,
    cells,
    make_envelopes_df,
    make_df,
    make_message,
    make_sale_record,
    collect_tuples,
    values,
)
from tillhouse.errors import InputError
from tillhouse.schemas import BRONZE_STREAM, SALE_FIELDS
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.drops import DropFolder
from tillhouse.sources.file_streams import read_amendment_stream
from tillhouse.sources.topics import FolderTopic, KafkaTopic
from tillhouse.streaming.ingest import (
    BRONZE_DROPS,
    create_drop_ingestion_job,
    message_ingestion,
)
from tillhouse.streaming.job import create_append_job

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_values_round_trip(spark, tmp_path, multiline):
    rng = random.Random(3)
    alphabet = ' ",\\a#é\t\x00' + ("\r\n" if multiline else "")
    rows = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randint(0, 4))) or None
            for _ in range(8)
        )
        for _ in range(500)
    ]
    rows += [SALE_FIELDS, (None,) * 8, ("x" * 50_000,) * 8]
    export = CsvFiles(str(tmp_path / "export"), multiline=multiline)
    export.write(cells(spark, [*rows, ("",) * 8]))
    export.check(spark)
    assert collect_multiset(export.read(spark)) == Counter([*rows, (None,) * 8])


def test_csv_check_validates_file_presence_and_header(spark, tmp_path):
    path = tmp_path / "export.csv"
    with pytest.raises(InputError, match="no CSV files"):
        CsvFiles(str(path)).check(spark)
    path.write_text("a,b,c,d,e,f,g,h\r\n" + ",".join(cell().values()) + "\r\n")
    with pytest.raises(InputError, match="expected"):
        CsvFiles(str(path)).check(spark)

    custom_header_csv = CsvFiles(str(path), header=tuple("abcdefgh"))
    custom_header_csv.check(spark)
    assert collect_tuples(custom_header_csv.read(spark), *SALE_FIELDS) == [
        tuple(cell().values())
    ]
    dtypes = dict(custom_header_csv.read_inferred(spark).dtypes)
    assert (dtypes["a"], dtypes["b"], dtypes["f"], dtypes["g"]) == (
        "string",
        "timestamp",
        "double",
        "int",
    )


def test_multipart_drop_files_parse_to_expected_rows(spark, tmp_path):
    rng = random.Random(4)
    raw_to_parsed = {
        "": None,
        '""': None,
        " a ": " a ",
        r"a\b": r"a\b",
        '"1,5"': "1,5",
        r'"12\" \\"': '12" \\',
        "\t": "\t",
    }
    raw_to_parsed |= {'"a\rb"': "a\rb", "c\r": "c\r"}
    file_names = [
        "a b+c%20.csv",
        "é/x=1.csv",
        "_hidden.csv",
        "",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    lines = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in ((-2, "  "), (-1, "head"), (0, ""))
    ]
    lines += [(name, 1, "head") for name in file_names]
    expected = Counter((name, "head", *[None] * 7, True) for name in file_names)
    for line_no in range(2, 400):
        name, fields = rng.choice(file_names), rng.choices(
            list(raw_to_parsed), k=rng.choice([1, 7, 8, 8, 9])
        )
        lines.append((name, line_no, ",".join(fields)))
        if fields != [""]:
            expected[
                name,
                *([raw_to_parsed[field] for field in fields] + [None] * 8)[:8],
                len(fields) != 8,
            ] += 1

    drop_folder = DropFolder(str(tmp_path / "drops"))
    drop_folder.deliver(make_df(spark, lines[::-1], LINES_SCHEMA), lines_per_part=150)
    assert collect_multiset(drop_folder.read(spark)) == expected
    assert drop_folder.read(spark).filter("ragged").count() == sum(
        count for row, count in expected.items() if row[-1]
    )


def test_drop_folder_tolerates_malformed_lines(spark, tmp_path):
    lines = [
        "head",
        'a,"never closed,b',
        'a,"x"y"z,b',
        "," * 1_000_001,
        "a,b,c,d,e,f,g,h",
    ]
    (tmp_path / "my file.csv").write_text("\n".join(lines))
    assert (
        values(DropFolder(str(tmp_path)).read(spark), "file_name")
        == ["my file.csv"] * 4
    )


def test_drop_files_are_ingested_once_regardless_of_mtime(warehouse, tmp_path):
    (tmp_path / "first.csv").write_text("head\nTX-1\n")
    create_drop_ingestion_job(warehouse, DropFolder(str(tmp_path))).drain()
    (tmp_path / "copy.csv").write_text("head\nTX-1\n")
    os.utime(tmp_path / "copy.csv", (86_400, 86_400))
    create_drop_ingestion_job(warehouse, DropFolder(str(tmp_path))).drain()
    assert sorted(values(warehouse.read(BRONZE_DROPS), "file_name")) == [
        "copy.csv",
        "first.csv",
    ]


def test_topic_and_amendment_files_are_ingested_once_regardless_of_mtime(
    spark, warehouse, topic, tmp_path
):
    amendments_dir = tmp_path / "amendments"
    for batch_no in range(2):
        existing_files = set(tmp_path.rglob("*.parquet"))
        topic.deliver(
            make_envelopes_df(spark, [make_message(batch_no, make_sale_record())])
        )
        amendments(spark, [make_amendment(batch_no, at())]).write.parquet(
            str(amendments_dir), mode="append"
        )
        for file in (
            set(tmp_path.rglob("*.parquet")) - existing_files if batch_no else ()
        ):
            os.utime(file, (86_400, 86_400))
        message_ingestion(warehouse, topic).drain()
        create_append_job(
            warehouse, "amendments", read_amendment_stream(spark, str(amendments_dir))
        ).drain()
    assert sorted(values(warehouse.read(BRONZE_STREAM), "_kafka_offset")) == [0, 1]
    assert sorted(values(warehouse.read("amendments"), "change_id")) == [0, 1]


def test_sent_messages_get_unique_partition_offset_pairs(spark, topic):
    for _ in range(2):
        topic.send(spark.range(0, 10, 1, 3).selectExpr("binary(string(id)) AS value"))
    topic.check(spark)
    assert len(set(collect_tuples(topic.read(spark), "partition", "offset"))) == 20
    assert set(values(topic.read(spark), "key")) == {None}


def test_folder_topic_check_validates_path_and_envelope_schema(spark, tmp_path):
    topic_dir = str(tmp_path / "other")
    with pytest.raises(InputError, match="no topic folder"):
        FolderTopic(topic_dir).check(spark)
    spark.range(1).write.parquet(topic_dir)
    with pytest.raises(InputError, match="envelope columns"):
        FolderTopic(topic_dir).check(spark)


def test_kafka_reader_starts_at_earliest_offset_and_tolerates_data_loss():
    options = KafkaTopic(
        "broker.invalid:9092", "sales", client_options={"minPartitions": "64"}
    ).reader_options()
    assert (
        options.items()
        >= {
            "subscribe": "sales",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }.items()
    )
    assert options["minPartitions"] == "64"
