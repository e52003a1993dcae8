"""Compare parallel CSV reads with a character-by-character reference parser. All test files are synthetic."""

import bz2
import csv
import io
import random

import pytest
from panelspark.plans.landing.download import load_download


def make_session_with_split_size(spark, n_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(n_bytes))
    return session


def reference_split_records(text: str) -> list[tuple[int, str]]:
    """Return each record's starting line number and text. Only a leading quote opens a quoted field."""
    records, record, line_no, state = [], "", 1, "start"
    for char in text:
        if char == "\n" and state != "quoted":
            records.append((line_no, record))
            record, line_no, state = "", line_no + record.count("\n") + 1, "start"
            continue
        record += char
        if char == '"' and state != "bare":
            state = "closed" if state == "quoted" else "quoted"
        elif state != "quoted":
            state = "start" if char == "," else "bare"
    return [
        (line_no, text)
        for line_no, text in [*records, (line_no, record.removesuffix("\n"))]
        if text not in ("", "\r")
    ]


@pytest.mark.parametrize(
    ("name", "pack"), [("sheet.csv", bytes), ("sheet.csv.bz2", bz2.compress)]
)
def test_load_download_stores_parsed_and_rejected_records(spark, tmp_path, name, pack):
    rng = random.Random(0)
    cells = [
        "",
        "NA",
        " a ",
        'say "hi"',
        "a,b",
        "line\n" * 900,
        "\r\n\r\n",
        '"\n"',
        "back\\",
        "\ufeff漢",
    ]
    rows = [
        [str(n), *rng.choices(cells, k=rng.choice([2, 2, 2, 1, 3]))] for n in range(300)
    ]
    text, expected = '"Row\nId",Outcome,Note\r\n', []
    for record_no, row in enumerate(rows, start=1):
        csv.writer(buffer := io.StringIO()).writerow(row)
        outcome = {2: "too_few_cells", 3: "loaded", 4: "too_many_cells"}[len(row)]
        values = [int(row[0]), *(cell or None for cell in row[1:]), None]
        values = (
            values if outcome == "loaded" else [None] * 3 + [buffer.getvalue()[:-2]]
        )
        expected.append((record_no, text.count("\n") + 1, outcome, *values))
        text += buffer.getvalue()
    expected.append(
        (301, text.count("\n") + 1, "unclosed_quote", None, None, None, '0,"cut\noff')
    )
    (tmp_path / name).write_bytes(pack((text + '0,"cut\noff').encode()))

    def load():
        return load_download(
            make_session_with_split_size(spark, 40_000),
            str(tmp_path / name),
            str(tmp_path / "store"),
            "row_id bigint",
        )

    stored_df = load()
    assert stored_df.columns == [
        "record_no",
        "first_line",
        "outcome",
        "row_id",
        "outcome_2",
        "note",
        "raw_text",
    ]
    assert sorted(stored_df.collect()) == expected
    (tmp_path / name).write_bytes(b"")
    assert sorted(load().inputFiles()) == sorted(stored_df.inputFiles())


@pytest.mark.parametrize(("max_record_bytes", "n_broken"), [(100, 2), (0, 4)])
def test_unclosed_quote_rejects_only_its_own_record(
    spark, tmp_path, max_record_bytes, n_broken
):
    valid_lines = "".join(f"{n},fine\n" for n in range(1000))
    (tmp_path / "a.csv").write_text(
        f'n,note\n-1,"two\nlines"\n-2,"stray\n{valid_lines}\n-3,"closed"\n-4,"stray\n{valid_lines}'
    )
    rows = load_download(
        make_session_with_split_size(spark, 4000),
        str(tmp_path / "a.csv"),
        max_record_bytes=max_record_bytes,
    ).collect()
    assert sorted(row.record_no for row in rows) == list(range(1, len(rows) + 1))
    assert sum(row.note == "fine" for row in rows) == 2000 and any(
        row.note == "closed" for row in rows
    )
    assert sum(row.outcome != "loaded" for row in rows) == n_broken
