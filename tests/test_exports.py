"""Export files built here: quoting styles, encodings, multi-line fields, width checks."""

import os
import tempfile

import pytest

from textlens.plans.exports import merge_exports
from textlens.sources.exports import (
    ExportWidthError,
    compact_corpus_table,
    export_files,
    file_inventory,
    ingest_exports,
    next_increment,
    parse_exports,
    read_corpus_table,
    scan_labeled_csv,
    upsert_corpus,
    write_increment,
)


def _write(folder, name, data: bytes, mtime: int):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def export_folder():
    # Made-up export records for the test.
    folder = tempfile.mkdtemp(prefix="run-exp-")
    _write(folder, "a_doubled.csv", b'"0","1","d","f","u","say ""hi"" now"\r\n"4","2","d","f","u","two\r\nlines"\r\n', 100)
    _write(folder, "b_backslash.csv", b'"4","3","d","f","u","a \\"quoted\\" word"\n"0","4","d","f","u","x"\n', 200)
    _write(folder, "c_latin1.csv", b'target,id,date,flag,user,text\n"0","5","d","f","u","caf\xe9"\n"4","1","d","f","u","newer"\n', 300)
    return folder


def read(spark, *paths):
    return parse_exports(export_files(spark, list(paths))).drop("width")


def as_file(spark, data: bytes, name="made.csv"):
    return spark.createDataFrame([(name, None, data)], "file_name string, exported_at timestamp, content binary")


def test_each_file_read_by_its_own_style(spark, export_folder):
    rows = {r["id"]: r for r in read(spark, export_folder).collect()}
    assert rows["2"]["text"] == "two\nlines"
    assert rows["3"]["text"] == 'a "quoted" word'
    assert rows["5"]["text"] == "café"
    assert "id" not in rows  # a header line is no record
    got = {r["id"]: r["text"] for r in read(spark, export_folder).collect() if r["file_name"] == "a_doubled.csv"}
    assert got["1"] == 'say "hi" now'


@pytest.mark.parametrize("inner, text", [(b'a ""b"" \\', 'a "b" \\'), (b'a \\"b\\" \\', 'a "b" \\'), (b'a "b" c \\', 'a "b" c \\')])
def test_text_ending_in_a_backslash_ends_there(spark, inner, text):
    # Made-up records in each quoting style.
    data = b'"0","1","d","f","u","' + inner + b'"\n"4","2","d","f","u","next"\n'
    assert [(r["id"], r["text"]) for r in parse_exports(as_file(spark, data)).orderBy("id").collect()] == [("1", text), ("2", "next")]


def test_width_is_that_of_most_records(spark):
    short_first = b'"0","8","d"\n"4","9","d","f","u","fine"\n"4","10","d","f","u","fine"\n'
    rows = {r["id"]: r for r in scan_labeled_csv(as_file(spark, short_first)).collect()}
    assert rows["8"]["text"] is None and rows["8"]["date"] == "d" and rows["9"]["text"] == "fine"
    both = as_file(spark, short_first).union(as_file(spark, b'"0","8","d"\n"0","9","d"\n', "three.csv"))
    with pytest.raises(ExportWidthError, match="three.csv has 3"):
        scan_labeled_csv(both)


@pytest.mark.parametrize("scale, records", [("sf0.01", {1000}), ("sf0.1", {10150})])
def test_no_record_is_lost(spark, scale, records):
    files = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "tweet_exports.parquet"))
    headers = sum(r["header_first"] for r in file_inventory(files).collect())
    assert {parse_exports(files).count() + headers} == records


def test_newest_file_wins(spark, export_folder):
    merged = {r["id"]: r for r in upsert_corpus(None, read(spark, export_folder)).collect()}
    assert merged["1"]["text"] == "newer" and merged["1"]["target"] == "4"
    assert len(merged) == len({r["id"] for r in read(spark, export_folder).collect()})


def test_records_without_a_numeric_id_are_set_aside(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-ids-"), "corpus")
    files = as_file(spark, b'"0","11","d","f","u","a"\n"0","","d","f","u","b"\n"0","id","d","f","u","c"\n')
    assert [r["id"] for r in merge_exports(files, table).collect()] == ["11"]
    assert spark.read.parquet(f"{table}_rejected").count() == 2


def test_damaged_table_is_an_error_not_an_empty_one(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-damaged-"), "corpus")
    assert next_increment(spark, table) == 0 and read_corpus_table(spark, table) is None
    os.makedirs(os.path.join(table, "increment=0"))
    _write(os.path.join(table, "increment=0"), "part-0.parquet", b"not a table", 1)
    with pytest.raises(Exception):
        next_increment(spark, table)
    assert os.listdir(table) == ["increment=0"]


def test_inventory_on_bytes(spark):
    rows = [
        ("crlf.csv", b'target,id,date,flag,user,text\r\n"0","1"\r\n'),
        ("latin.csv", b'"0","1","d","f","u","caf\xe9"\n'),
        ("empty.csv", b""),
        ("headeronly.csv", b"target,id,date,flag,user,text"),
    ]
    df = spark.createDataFrame(rows, "file_name string, content binary")
    got = {r["file_name"]: r for r in file_inventory(df).collect()}
    assert (got["crlf.csv"]["crlf"], got["crlf.csv"]["header_first"], got["crlf.csv"]["line_feeds"]) == (True, True, 2)
    assert got["latin.csv"]["valid_utf8"] is False and got["latin.csv"]["header_first"] is False
    e = got["empty.csv"]
    assert (e["bytes"], e["valid_utf8"], e["line_feeds"], e["crlf"], e["header_first"]) == (0, True, 0, False, False)
    assert got["headeronly.csv"]["header_first"] is True


def test_increments_merge_and_remerge(spark, export_folder):
    table = os.path.join(tempfile.mkdtemp(prefix="run-corpus-"), "corpus")
    older = os.path.join(export_folder, "a_doubled.csv")
    newer = os.path.join(export_folder, "c_latin1.csv")
    write_increment(read(spark, older), table, 0)
    assert {r["id"]: r["text"] for r in read_corpus_table(spark, table).collect()}["1"] == 'say "hi" now'
    write_increment(read(spark, newer), table, 1)
    first = sorted(tuple(r) for r in read_corpus_table(spark, table).collect())
    write_increment(read(spark, newer), table, 1)
    again = sorted(tuple(r) for r in read_corpus_table(spark, table).collect())
    assert first == again
    assert {r[1]: r[5] for r in first}["1"] == "newer"


def test_compaction_keeps_the_view(spark, export_folder):
    base = tempfile.mkdtemp(prefix="run-compact-")
    table, compacted = os.path.join(base, "corpus"), os.path.join(base, "corpus_v2")
    for i, name in enumerate(sorted(os.listdir(export_folder))):
        write_increment(read(spark, os.path.join(export_folder, name)), table, i)
    before = sorted(tuple(r) for r in read_corpus_table(spark, table).collect())
    after = sorted(tuple(r) for r in compact_corpus_table(spark, table, compacted).collect())
    assert before == after
    assert sorted(tuple(r) for r in read_corpus_table(spark, table).collect()) == before


# Made-up awkward export: embedded comma, multi-line field, neutral code, empty
# and blank text, doubled quotes, a Latin-1 byte, a short and a long record, and
# a trailing backslash.
AWKWARD = (
    b'"0","1","d","f","u","plain, comma"\n'
    b'"4","2","d","f","u","two\nlines"\n'
    b'"2","3","d","f","u","neutral"\n'
    b'"4","4","d","f","u",""\n'
    b'"0","5","d","f","u","   "\n'
    b'"4","6","d","f","u","say ""hi"" now"\n'
    b'"0","7","d","f","u","caf\xe9"\n'
    b'"0","8","d"\n'
    b'"4","9","d","f","u","x","extra"\n'
    b'"4","10","d","f","u","ends \\"\n'
    b'"0","11","d","f","u","next"\n'
    b'"0","12","d","f","u","last"\n'
)


def test_awkward_records(spark):
    from textlens.operators.prepare import clean_corpus

    records = parse_exports(as_file(spark, AWKWARD))
    rows = {r["id"]: r for r in records.collect()}
    assert len(rows) == records.count() == 12 and clean_corpus(records).count() == 9
    assert rows["6"]["text"] == 'say "hi" now' and rows["7"]["text"] == "café"
    assert rows["10"]["text"] == "ends \\" and rows["11"]["text"] == "next"
    assert rows["9"]["text"] == "x" and rows["9"]["width"] == 7 and rows["8"]["width"] == 3


@pytest.mark.parametrize(
    "line, fields",
    [
        (b"0,12,d,f,u,short id", ["0", "12", "d", "f", "u", "short id"]),
        (b"-1,99,d,f,u,another code", ["-1", "99", "d", "f", "u", "another code"]),
        (b'good,"7","d",f,"Smith, J","a, b"', ["good", "7", "d", "f", "Smith, J", "a, b"]),
        (b'"0","1","d","f","u","text","six","seven"', ["0", "1", "d", "f", "u", "text"]),
        (b"0,1,d,f,u,text,six", ["0", "1", "d", "f", "u", "text"]),
        (b'"0","1","d","f","u",""', ["0", "1", "d", "f", "u", ""]),
        (b",,,,,", [""] * 6),
        (b'"0","1","d","f","u","4,2,x\n0,3,d,f,u,in a text"', ["0", "1", "d", "f", "u", "4,2,x\n0,3,d,f,u,in a text"]),
        (b'"0","1","d","f","u","' + b'a "b" c' * 20_000 + b'"', ["0", "1", "d", "f", "u", 'a "b" c' * 20_000]),
        (b"0,1,d,f,u" + b",x" * 20_000, ["0", "1", "d", "f", "u", "x"]),
        (b'"target","id","date","flag","user","text"', None),
    ],
)
def test_records_end_where_their_quotes_close(spark, line, fields):
    # Made-up records, each between two others.
    data = b'"4","2","d","f","u","before"\r\n' + line + b'\n\n"4","3","d","f","u","after"\n'
    found = [[row[name] for name in ("target", "id", "date", "flag", "user", "text")] for row in parse_exports(as_file(spark, data)).collect()]
    around = [["4", "2", "d", "f", "u", "before"], ["4", "3", "d", "f", "u", "after"]]
    assert found == [around[0], *([fields] if fields else []), around[1]]


def test_ingest_writes_a_per_file_summary(spark, export_folder):
    out = tempfile.mkdtemp(prefix="run-ingest-")
    labelled = ingest_exports(export_files(spark, export_folder), out)
    files = {r["file_name"]: r for r in spark.read.parquet(os.path.join(out, "files")).collect()}
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert set(files) == {"a_doubled.csv", "b_backslash.csv", "c_latin1.csv"}
    assert sum(r["clean"] for r in files.values()) == labelled.count()
    assert sum(r["records"] - r["clean"] for r in files.values()) == quarantined
    assert files["c_latin1.csv"]["records"] == 2  # without the header line
