"""Tests that compare the landed-file jobs with the standard library's CSV and JSON parsers."""

import csv
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelspark.plans.federal.feeds import HOSPITAL_MEASURES
from panelspark.plans.landing.inspection import landed_file_audit
from panelspark.plans.landing.ledger import ingest_landing_folder
from panelspark.plans.landing.loaders import read_case_files, read_tracking_json
from panelspark.plans.landing.mobility_files import publish_mobility_files
from panelspark.sources.commits import CommitLog
from panelspark.sources.keyed_table import KeyedTable
from panelspark.streaming.snapshot_files import SnapshotStore, stream_snapshot_files
from tests.support.downloads import write_with_unique_mtime, stop
from tests.support.plain_values import (
    number,
    parse_strict_json,
    whole_number,
    year_month_day,
)
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    read_released_records,
    get_release_folder,
    run_sql,
    write_tables,
)

CSV_FEEDS = ["cases", "snapshot", "sheet", "mobility", "population", "density"]
PARSERS_BY_TYPE = {
    "empty": lambda _: None,
    "bigint": whole_number,
    "double": number,
    "date": year_month_day,
    "string": str,
}

csv.field_size_limit(10_000_000)


class CsvFile:
    """A landed CSV file parsed with the standard library."""

    def __init__(self, file: dict) -> None:
        encoding = "latin-1" if file["feed"] in ("population", "density") else "utf-8"
        text = (
            file["content"]
            .removeprefix(b"\xef\xbb\xbf")
            .decode(encoding, errors="replace")
        )
        # The sentinel line parses as a separate record unless the file ends inside a quoted field.
        *records, last_record = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        self.cut_off = last_record != ["end"]
        self.header, *data_records = records[
            1 if file["feed"] == "density" else 0 :
        ] or [[]]
        self.accepted = [
            cells for cells in data_records if len(cells) == len(self.header)
        ]
        self.widths = [len(cells) for cells in data_records]
        self.n_rejected = len(data_records) - len(self.accepted)
        self.nulls = ("",) if file["feed"] == "sheet" else ("", "NA")

    def cell(self, cells: list[str], name: str, occurrence: int = 1) -> str | None:
        matches = [
            cell
            for column, cell in zip(self.header, cells, strict=True)
            if column == name
        ][occurrence - 1 :]
        return matches[0] if matches and matches[0] not in self.nulls else None


def read_feed_files(data_dir: str, *feeds: str) -> list[dict]:
    return [
        file for file in read_rows(data_dir, "landed_files") if file["feed"] in feeds
    ]


def read_feed_records(data_dir: str, feed: str):
    """Yield each accepted record's source file and a function that looks up its cells by column name."""
    for file in read_feed_files(data_dir, feed):
        parsed = CsvFile(file)
        for cells in parsed.accepted:
            yield file, lambda *args, parsed=parsed, cells=cells: parsed.cell(
                cells, *args
            )


def parse_json_objects(file: dict) -> list[dict] | None:
    try:
        value = parse_strict_json(file["content"])
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


@pytest.mark.job("read_case_files")
def test_case_files(result, data_dir):
    expected = [
        {"file_id": file["file_id"], "date": year_month_day(get_cell("date"))}
        | {name: get_cell(name) for name in ("county", "state", "fips")}
        | {name: whole_number(get_cell(name)) for name in ("cases", "deaths")}
        for file, get_cell in read_feed_records(data_dir, "cases")
    ]
    assert_same_rows(result, expected)


@pytest.mark.job("read_population_files")
def test_population_files(result, data_dir):
    columns = [
        "SUMLEV",
        "REGION",
        "DIVISION",
        "STATE",
        "COUNTY",
        "STNAME",
        "CTYNAME",
        "POPESTIMATE2019",
    ]
    expected = [
        {"file_id": file["file_id"]}
        | {column.lower(): get_cell(column) for column in columns}
        for file, get_cell in read_feed_records(data_dir, "population")
    ]
    assert_same_rows(result, expected)


@pytest.mark.job("read_density_files")
def test_density_files(result, data_dir):
    expected = []
    for file, get_cell in read_feed_records(data_dir, "density"):
        population = number(get_cell("Population"))
        area = number(get_cell("Area in square miles - Total area"))
        expected.append(
            {
                "file_id": file["file_id"],
                "target_geo_id2": get_cell("Target Geo Id2"),
                "geographic_area": get_cell("Geographic area"),
                "geographic_area_2": get_cell("Geographic area", 2),
                "population": population,
                "total_area": area,
                "pop_density": (
                    population / area if population is not None and area else None
                ),
            }
        )
    assert_same_rows(result, expected)


@pytest.mark.job("read_snapshot_files")
def test_snapshot_files(result, data_dir):
    expected = []
    for file, get_cell in read_feed_records(data_dir, "snapshot"):
        date_match = re.fullmatch(r"hosp_(\d{4}-\d\d-\d\d)\.csv", file["file_name"])
        expected.append(
            {
                "file_id": file["file_id"],
                "snapshot_date": date_match and year_month_day(date_match[1]),
            }
            | {"date": year_month_day(get_cell("date"))}
            | {name: get_cell(name) for name in ("state", "reporting_cutoff_start")}
            | {name: whole_number(get_cell(name)) for name in HOSPITAL_MEASURES}
        )
    assert_same_rows(result, expected)


@pytest.mark.job("read_sheet_files")
def test_sheet_files(result, data_dir):
    expected = [
        {"file_id": file["file_id"]}
        | {
            name: get_cell(name)
            for name in ("include", "geometry", "name", "description")
        }
        for file, get_cell in read_feed_records(data_dir, "sheet")
    ]
    assert_same_rows(result, expected)


@pytest.mark.job("read_tracking_json")
def test_tracking_json(result, data_dir):
    count_fields = {
        "positive": "positive",
        "death": "death",
        "positive_increase": "positiveIncrease",
        "death_increase": "deathIncrease",
        "total_test_results_increase": "totalTestResultsIncrease",
        "hospitalized_currently": "hospitalizedCurrently",
    }
    expected = []
    for file in read_feed_files(data_dir, "tracking"):
        for record in parse_json_objects(file) or []:
            str_fields = {
                name: value for name, value in record.items() if type(value) is str
            }
            int_fields = {
                name: str(value) for name, value in record.items() if type(value) is int
            }
            date = year_month_day(
                re.sub(
                    r"^(\d{4})(\d\d)(\d\d)$", r"\1-\2-\3", int_fields.get("date", "")
                )
            )
            expected.append(
                {
                    "file_id": file["file_id"],
                    "date": date,
                    "state": str_fields.get("state"),
                    "fips": str_fields.get("fips"),
                }
                | {
                    name: whole_number(int_fields.get(field))
                    for name, field in count_fields.items()
                }
            )
    assert_same_rows(result, expected)


@pytest.mark.job("landed_file_audit")
def test_audit(result, data_dir):
    expected, first_file_ids = [], {}
    for file in sorted(
        read_rows(data_dir, "landed_files"), key=lambda file: file["file_id"]
    ):
        if file["feed"] == "tracking":
            objects = parse_json_objects(file)
            counts = None if objects is None else (len(objects), 0)
        else:
            parsed = CsvFile(file)
            counts = (
                (len(parsed.accepted), parsed.n_rejected)
                if parsed.header and not parsed.cut_off
                else None
            )
        dedup_key = (file["feed"], file["content"])
        expected.append(
            {
                "file_id": file["file_id"],
                "feed": file["feed"],
                "n_bytes": len(file["content"]),
            }
            | {
                "status": (
                    "empty" if not file["content"] else "ok" if counts else "unreadable"
                )
            }
            | dict(zip(("n_accepted", "n_rejected"), counts or (0, 0), strict=True))
            | {"duplicate_of": first_file_ids.get(dedup_key)}
        )
        first_file_ids.setdefault(dedup_key, file["file_id"])
    assert_same_rows(result, expected)


def normalize_header(header: list[str]) -> list[str]:
    token_lists = (
        re.findall("[A-Za-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", raw_name))
        for raw_name in header
    )
    names = ["_".join(tokens).lower() or "x" for tokens in token_lists]
    while len(set(names)) < len(names):
        names = [
            f"{name}_{names[: n + 1].count(name)}" if name in names[:n] else name
            for n, name in enumerate(names)
        ]
    return names


@pytest.mark.job("clean_header_names")
def test_header_names(result, data_dir):
    file_counts = Counter()
    for file in read_feed_files(data_dir, *CSV_FEEDS):
        header = CsvFile(file).header
        file_counts.update(
            (file["feed"], *pair)
            for pair in zip(header, normalize_header(header), strict=True)
        )
    columns = ("feed", "raw_name", "clean_name", "n_files")
    assert_same_rows(
        result,
        [dict(zip(columns, (*key, n), strict=True)) for key, n in file_counts.items()],
    )


def infer_column_type(name: str, values: list[str]) -> str:
    inferred_type = next(
        dtype
        for dtype, parse in PARSERS_BY_TYPE.items()
        if all(parse(value) is not None for value in values)
    )
    return "string" if name == "sub_region_2" else inferred_type


@pytest.mark.job("infer_column_types")
def test_column_types(result, data_dir):
    expected = []
    for file in read_feed_files(data_dir, "mobility"):
        parsed = CsvFile(file)
        for index, name in enumerate(parsed.header):
            values = [
                cells[index]
                for cells in parsed.accepted
                if cells[index] not in parsed.nulls
            ]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "column_index": index,
                    "column_name": name,
                    "n_values": len(values),
                }
                | {"inferred_type": infer_column_type(name, values)}
            )
    assert_same_rows(result, expected)


def mobility_records(data_dir: str) -> tuple[list[tuple[dict, dict]], dict[str, str]]:
    """Return the key and typed values of each accepted record, and the inferred type of each column."""
    records, columns = [], set()
    for file in read_feed_files(data_dir, "mobility"):
        parsed = CsvFile(file)
        columns.update(header := normalize_header(parsed.header))
        record_numbers = [
            n for n, width in enumerate(parsed.widths, start=1) if width == len(header)
        ]
        for record_no, cells in zip(record_numbers, parsed.accepted, strict=True):
            values = {
                name: cell
                for name, cell in zip(header, cells, strict=True)
                if cell not in parsed.nulls
            }
            records.append(
                ({"file_id": file["file_id"], "record_no": record_no}, values)
            )
    types = {
        name: infer_column_type(
            name, [values[name] for _, values in records if name in values]
        )
        for name in columns
    }
    return [
        (key, {name: PARSERS_BY_TYPE[types[name]](row[name]) for name in row})
        for key, row in records
    ], types


@pytest.mark.job("read_mobility_files")
def test_mobility_schema_is_inferred_across_files(result, data_dir):
    records, types = mobility_records(data_dir)
    expected = [
        key
        | {"column_name": name, "inferred_type": inferred_type}
        | {
            f"{dtype}_value": values.get(name) if dtype == inferred_type else None
            for dtype in list(PARSERS_BY_TYPE)[1:]
        }
        for key, values in records
        for name, inferred_type in types.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.job("publish_mobility_files")
def test_published_mobility_files(result, data_dir):
    records, types = mobility_records(data_dir)
    states = (
        run_sql(data_dir, "state_attributes")
        .sort_by([("state_abb", "descending")])
        .to_pylist()
    )
    state_codes = {row["state"]: row["state_abb"] for row in states}
    expected = []
    for key, values in records:
        state = values.get("sub_region_1", "All States")
        location = {
            "state": state,
            "county": values.get("sub_region_2", "All Counties"),
            "state_abb": state_codes.get(state),
        }
        for name in types.keys() - {"sub_region_1", "sub_region_2"}:
            cell = {"column_name": name, "number_value": None, "text_value": None}
            if name in values:
                is_numeric = types[name] in ("bigint", "double")
                cell |= (
                    {"number_value": float(values[name])}
                    if is_numeric
                    else {"text_value": str(values[name])}
                )
            if values.get("country_region") == "United States":
                expected.append(key | location | cell)
    assert_same_rows(result, expected)


def test_unknown_columns_are_published_regardless_of_name(spark, tmp_path):
    files = [
        b"country_region,Parks %,state,file_id\nUnited States,1.5,open,07\n",
        b"country_region\nUnited States\n",
    ]
    data_dir = write_tables(
        tmp_path / "in",
        landed_files=[{"feed": "mobility", "content": content} for content in files],
    )
    cells = (
        publish_mobility_files(spark, data_dir, str(tmp_path / "out"))
        .where("file_id = 1")
        .collect()
    )
    values = {cell.column_name: cell.number_value or cell.text_value for cell in cells}
    assert values == {
        "country_region": "United States",
        "parks": 1.5,
        "state": "open",
        "file_id": 7,
    }
    rows = read_released_records(tmp_path / "out", "mobility")
    assert [(row["parks"], row["state"]) for row in rows] == [
        ("1.5", "All States"),
        ("", "All States"),
    ]


@pytest.mark.job("ingest_landing_folder")
def test_ledger_tracks_every_file_and_record(result, data_dir):
    expected = []
    seen_files = set()
    line_counts = Counter()
    for file in sorted(
        read_rows(data_dir, "landed_files"), key=lambda file: file["file_id"]
    ):
        feed, parsed, objects = (
            file["feed"],
            None,
            parse_json_objects(file) if file["feed"] == "tracking" else None,
        )
        width_diffs = None if objects is None else [0] * len(objects)
        if (
            feed != "tracking"
            and (parsed := CsvFile(file)).header
            and not parsed.cut_off
        ):
            width_diffs = [width - len(parsed.header) for width in parsed.widths]
        skip_reasons = {"empty": not file["content"], "unreadable": width_diffs is None}
        skip_reasons |= {
            "duplicate": (feed, file["content"]) in seen_files,
            "no_records": not width_diffs,
        }
        seen_files.add((feed, file["content"]))

        rows = [
            (0, reason, None) for reason, applies in skip_reasons.items() if applies
        ][:1]
        for record_no, width_diff in enumerate([] if rows else width_diffs, start=1):
            line_counts[feed] += 1
            outcome = (
                "too_few_cells"
                if width_diff < 0
                else "too_many_cells" if width_diff else "loaded"
            )
            rows.append((record_no, outcome, line_counts[feed]))
        columns = ("file_id", "feed", "record_no", "outcome", "line_no")
        expected += [
            dict(zip(columns, (file["file_id"], feed, *row), strict=True))
            for row in rows
        ]
    assert_same_rows(result.drop_columns("raw_text"), expected)
    assert all(
        (row["raw_text"] is not None) == row["outcome"].startswith("too")
        for row in result.to_pylist()
    )


def write_landed_files(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_folder_input_matches_table_input_for_nested_empty_and_hidden_files(
    spark, tmp_path
):
    names = [
        "cases/2020/b.csv",
        "cases/_late.csv",
        "cases/_old/.c [1].csv",
        "cases/plain é.csv",
    ]
    files = {name: f"county\n{name}\n".encode() for name in names} | {
        "cases/zero.csv": b"",
        "sheet/_zero": b"",
    }
    rows = [
        {"feed": name.split("/")[0], "content": content}
        for name, content in files.items()
    ]
    data_dir = write_tables(tmp_path / "table", landed_files=rows)
    landing_dir = write_landed_files(tmp_path / "in [x]", files)
    columns_by_job = {
        read_case_files: ["county"],
        landed_file_audit: ["feed", "status", "n_bytes", "n_accepted"],
    }
    for job, columns in columns_by_job.items():
        folder_df = job(spark, "unused", landing_dir=landing_dir).select(*columns)
        assert_same_rows(folder_df, job(spark, data_dir).select(*columns).toArrow())
    assert read_tracking_json(spark, "unused", landing_dir=landing_dir).collect() == []


def test_rejected_records_are_quarantined_with_source_file_metadata(spark, tmp_path):
    # Synthetic file with three malformed records: too few fields, too many fields and truncated.
    content = b'county,cases\nAsh,1\nElm\nOak,2,3\nYew,"4'
    data_dir = write_tables(
        tmp_path / "in",
        landed_files=[{"feed": "cases", "file_name": "a.csv", "content": content}],
    )
    for _ in range(2):
        loaded_df = read_case_files(spark, data_dir, str(tmp_path / "out"))

    assert [row.county for row in loaded_df.collect()] == ["Ash"]
    assert [
        tuple(row.values())
        for row in pq.read_table(
            get_release_folder(tmp_path / "out", "rejects")
        ).to_pylist()
    ] == [
        (1, "a.csv", 2, "cell_count", "Elm"),
        (1, "a.csv", 3, "cell_count", "Oak,2,3"),
        (1, "a.csv", 4, "unclosed_quote", 'Yew,"4'),
    ]


def test_folder_input_handles_duplicate_and_truncated_files(spark, tmp_path):
    # Synthetic downloads: one valid, one duplicate and one truncated.
    files = {
        "a.json": '[{"state": "MN"}]',
        "b.json": '[{"state": "MN"}]',
        "c.json": '[{"state": "NC"}, {',
    }
    folder = tmp_path / "landing/tracking"
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_text(text)
    landing_dir = str(folder.parent)

    loaded_df = read_tracking_json(
        spark, "unused", str(tmp_path / "out"), landing_dir=landing_dir
    )
    assert [row.state for row in loaded_df.collect()] == ["MN", "MN"]
    rejects = pq.read_table(get_release_folder(tmp_path / "out", "rejects")).select(
        ["file_name", "reason"]
    )
    assert rejects.to_pylist() == [{"file_name": "c.json", "reason": "unreadable"}]

    original, duplicate, truncated = sorted(
        landed_file_audit(spark, "unused", landing_dir=landing_dir).collect()
    )
    assert (original.duplicate_of, duplicate.duplicate_of, truncated.status) == (
        None,
        original.file_id,
        "unreadable",
    )


def reference_streamed_snapshots(files: list[dict], history: list[dict]) -> list[dict]:
    latest_by_name = {}
    file_versions = []
    rows = []
    seen_keys = set()
    for file in sorted(files, key=lambda file: file["file_id"]):
        if latest_by_name.get(file["file_name"], {}).get("content") != file["content"]:
            latest_by_name[file["file_name"]] = file
            file_versions.append(file)
    history_dates = set(filter(None, (year_month_day(row["date"]) for row in history)))
    for file in sorted(file_versions, key=lambda file: file["file_name"]):
        parsed, date_match = CsvFile(file), re.fullmatch(
            r"hosp_(\d{4}-\d\d-\d\d)\.csv", file["file_name"], re.ASCII
        )
        record_numbers = [
            n
            for n, width in enumerate(parsed.widths, start=1)
            if width == len(parsed.header)
        ]
        for record_no, cells in zip(record_numbers, parsed.accepted, strict=True):
            state, date = parsed.cell(cells, "state"), year_month_day(
                parsed.cell(cells, "date")
            )
            status_flags = {
                "replaced": latest_by_name[file["file_name"]] is not file,
                "undated": date is None,
            }
            status_flags |= {
                "repeat": (state, date) in seen_keys,
                "settled": date and any(day >= date for day in history_dates),
            }
            seen_keys |= set() if status_flags["replaced"] else {(state, date)}
            rows.append(
                {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "state": state,
                    "date": date,
                }
                | {
                    "status": next(
                        filter(status_flags.get, status_flags), "provisional"
                    )
                }
                | {"snapshot_date": date_match and year_month_day(date_match[1])}
                | {
                    "reporting_cutoff_start": parsed.cell(
                        cells, "reporting_cutoff_start"
                    )
                }
                | {
                    name: whole_number(parsed.cell(cells, name))
                    for name in HOSPITAL_MEASURES
                }
            )
    return rows


@pytest.mark.job("stream_snapshot_files")
def test_streamed_snapshot_files(result, data_dir):
    expected = reference_streamed_snapshots(
        read_feed_files(data_dir, "snapshot"), read_rows(data_dir, "hospital_history")
    )
    assert_same_rows(result, expected)


def test_folder_stream_detects_overwritten_snapshots_and_recovers_from_failures(
    spark, tmp_path, monkeypatch
):
    def fail_after_commit(*args, original_commit=KeyedTable.commit):
        stop(original_commit(*args))

    # Synthetic snapshots with schema drift. The first is emptied, then redelivered with its original content.
    first_csv = b"state,date,currently_hospitalized\nMN,2021-01-01,1\nMN,2021-01-02,2\n,2021-01-02,3\nshort\n"
    second_csv = b'date,note,state\n2021/1/2,"a\nb",MN\n2021-01-02,,NA\nsoon,,MN\n2021-01-03,,"cut'
    runs = [
        ({"hosp_2021-01-02.csv": first_csv, "hosp_2021-01-03.csv": second_csv}, None),
        (
            {"hosp_2021-01-02.csv": b"", "hosp_2021-01-03.csv": second_csv},
            (CommitLog, "append", stop),
        ),
        (
            {
                "_late.csv": b"state,date\nMN,2021-01-01",
                "hosp_2021-01-02.csv": first_csv,
            },
            (KeyedTable, "commit", fail_after_commit),
        ),
    ]
    history = [{"state": "NC", "date": "2021-01-01"}]
    files = []
    data_dir = write_tables(tmp_path / "tables", hospital_history=history)

    def run_stream():
        return stream_snapshot_files(
            spark, data_dir, str(tmp_path / "store"), landing_dir=str(tmp_path / "in")
        )

    for landed_files, injected_failure in runs:
        for name, content in landed_files.items():
            write_with_unique_mtime(tmp_path / "in/snapshot" / name, content)
            files.append(
                {
                    "file_id": len(files) + 1,
                    "feed": "snapshot",
                    "file_name": name,
                    "content": content,
                }
            )
        if injected_failure:
            with monkeypatch.context() as patch, pytest.raises(
                (InterruptedError, StreamingQueryException)
            ):
                patch.setattr(*injected_failure)
                run_stream()
        assert_same_rows(run_stream(), reference_streamed_snapshots(files, history))

    rejects_df = (
        SnapshotStore(spark, str(tmp_path / "store"))
        .rejects.read()
        .select("file_id", "record_no", "reason")
    )
    assert sorted(rejects_df.collect()) == [
        (1, 4, "cell_count"),
        (2, 4, "unclosed_quote"),
        (6, 4, "cell_count"),
    ]
