"""Generate a small input dataset with many edge cases and data quality issues.

All data is synthetic, including the locations, the counts, and the malformed dates, cells and files.
"""

from __future__ import annotations

import datetime
import json
import random
from collections.abc import Iterator, Sequence
from pathlib import Path

from panelspark.sources.tables import ADMISSIONS, BEDS, ICU_PATIENTS, TRACKING_MEASURES
from tests.support.tables import day, write_tables

N_DAYS = 75

# (state code, name, FIPS code). Includes one duplicate name and one duplicate FIPS code.
STATES = [
    ("MN", "Minnow", "01"),
    ("NC", "North Maine", "02"),
    ("NA", "NA", "03"),
    ("ÉT", 'État, "libre"', "104"),
    ("XX", "Minnow", "05"),
    ("", "", "06"),
    ("mn", "Territory ", "01"),
    ("ZZ", "Nowhere", None),
]

GEOMETRY_CELLS = [
    None,
    "",
    " \t\r\n",
    "see drawing",
    "[[1, 2], [3",
    "[1, 2] and more",
    "[1, 2], [3, 4]",
    "[1, 2]]",
    "{'type': 'Point'}",
    "[NaN, 1]",
    "[01, 2]",
    "null",
    "42",
    "true",
    '"[1, 2]"',
    "[]",
    "[[], [1, 2]]",
    '["1", "2"]',
    "{}",
    '{"type": 5, "coordinates": [1, 2]}',
    '{"type": null}',
    '{"Type": "Point"}',
    "[7]",
    " [ -1.5 , 2e1, 300 ]\n",
    "[[0, 0], [4, 1E-7]]",
    "[[[0, 0], [4, 0], [4, 2], [0, 0]]]",
    "[[[[0, 0], [4, 0, 9], [0, 0]]], [[[10, 10], [12.123456789012345, 14]], []], []]",
    "[[], [[[1, 2]]]]",
    "[[[]]]",
    "[[[[1]]]]",
    "[[[[1, 2], null]]]",
    '[[[[1, "2"], [3, 4], "[5,6]"]]]',
    "[[[[[1, 2]]]]]",
    '{"type": "Point", "coordinates": []}',
    '{"type": "Circle", "radius": [9, 9]}',
    '{"type": "", "coordinates": [1, 2]}',
    '{"type": "Point", "bbox": [-99, -99, 99, 99], "coordinates": [1, 2], "properties": {"coordinates": [8, 8]}}',
    '{"type": "Polygon", "coordinates": [], "type": "Point", "coordinates": [3, 4]}',
    '{"type": "Feature"}',
    '{"type": "Feature", "geometry": null, "properties": {"type": "sketch", "grid": [50, 60]}}',
    '{"geometry": {"coordinates": [[1, 2], [3, 4]], "type": "LineString"}, "type": "Feature"}',
    '{"type": "FeatureCollection"}',
    '{"type": "FeatureCollection", "features": []}',
    '{"type": "FeatureCollection", "features": {"type": "Feature"}}',
    '{"type": "FeatureCollection", "features": [null, 3, {"geometry": {"type": "Point", "coordinates": [5, 6]}}, {}]}',
    '{"type": "GeometryCollection", "geometries": []}',
    """{"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [1, 1]},
        {"type": "GeometryCollection", "geometries": [
            {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [-7, 30]}]}]}]}""",
    json.dumps([[[[n / 8, -n / 4] for n in range(5000)]]]),
]

FREE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "007",
    " padded ",
    'say "hi", then go',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "\n",
    "#hash",
    "নদী über 河 😀",
    "{zone} $1 %s",
    "long " * 3000,
]
NUMBER_TEXTS = [
    None,
    "",
    "0",
    "1",
    "2",
    " 2",
    "2.0",
    "-0",
    "1e0",
    "12,5",
    "NaN",
    "sold",
    "-90",
    "90.5",
    "180",
    "-181",
]

_SHEET_FILE = 'name,geometry,include,description\r\n NA ,"[1,\r\n2]",y,"a ""b"" \\"\n"",NA,,"x\n\ny"\n'
_SNAPSHOT_FILE = "date,state,currently_hospitalized\n2020.8.1,NA,4.7e1\n2020-02-30,MN,9223372036854775808\n"
_DENSITY_HEADER = "c1,c2\n\nGeographic area,Population,Geographic area,Area in square miles - Total area\n"

LANDED_FILES = [
    ("cases", "a.csv", b""),
    ("cases", "a.csv", b""),
    ("cases", "a.csv", b"\xef\xbb\xbf"),
    ("cases", "a.csv", b"\r\n\n"),
    ("cases", "a.csv", b"date,county"),
    (
        "cases",
        "a.csv",
        b'\xef\xbb\xbf"fips",date,cases\r\n01001,2020-7-1,47.0\r\n\r\n"NA",,"3,002"\r\n1,2\r\n1,2,3,4',
    ),
    (
        "cases",
        "a.csv",
        b'county,Cases,deaths,county\n5" Pipe,1, 47,x\n"a"b,1,4.5,x\n,,,\n \n',
    ),
    ("cases", "a.csv", b'county\n""\n \nbad \xff byte\n'),
    ("cases", "a.csv", b'county,state\nAsh,Minnow\nElm,"cut\noff'),
    (
        "population",
        "p.csv",
        "STATE,COUNTY,CTYNAME,stname\n01,001,Doña Ana ,x\n01,001,Doña Ana ,x\n".encode(
            "latin-1"
        ),
    ),
    ("density", "d.csv", b"only,codes\n"),
    (
        "density",
        "d.csv",
        f"{_DENSITY_HEADER}A,10,Bé,4\nA,10(r1),B,4\nA,10,B,0.00\nA\n".encode("latin-1"),
    ),
    ("density", "d.csv", b"c1\nGeographic area,Target Geo Id2\nA,01001\n"),
    ("snapshot", "hosp_2020-08-01.csv", _SNAPSHOT_FILE.encode()),
    ("snapshot", "hosp_2020-8-1.csv", _SNAPSHOT_FILE.encode()),
    ("snapshot", "hosp_2020-02-30.csv", _SNAPSHOT_FILE.encode()),
    ("sheet", "s.csv", _SHEET_FILE.encode()),
    (
        "sheet",
        "s.csv",
        ('description,name\n"' + 'নদী ""x"",\n' * 20000 + '",long\n').encode(),
    ),
    ("mobility", "m.csv", _SHEET_FILE.encode()),
    (
        "mobility",
        "m.csv",
        "sub_region_2,retailChange,retail change,,%,Éa__B,aBC\n".encode(),
    ),
    (
        "mobility",
        "m.csv",
        b"sub_region_2,a,b,c,d,e\n1,1,1,2020-1-1,1,NA\n2,2.0,2.5,2020/1/2,2020-1-1,\nx,x\n",
    ),
    ("tracking", "t.json", b""),
    ("tracking", "t.json", b" "),
    ("tracking", "t.json", b"[]"),
    ("tracking", "t.json", b"null"),
    ("tracking", "t.json", b'{"date": 20200801}'),
    ("tracking", "t.json", b'[{"date": 20200801}, {"date": 2'),
    ("tracking", "t.json", b'[{"date": 20200801}, 5]'),
    ("tracking", "t.json", b'[{"date": 20200801}, null]'),
    ("tracking", "t.json", b'[{"date": 20200801}, "{}"]'),
    ("tracking", "t.json", b'[{"date": 20200801}] [{}]'),
    ("tracking", "t.json", b'[{"date": 20200801}], [{}]'),
    (
        "tracking",
        "t.json",
        b'[{},\n{"date": 20200230, "state": 7, "fips": "01", "positive": "12", "death": 1.5}]\n',
    ),
    (
        "tracking",
        "t.json",
        b'[{"date": 20200801, "State": "x", "deathIncrease": -3, "note": {"state": "inner"}}]',
    ),
    (
        "tracking",
        "t.json",
        b'[{"date": "20200801", "positive": true, "death": 9223372036854775808, "state": ""}]',
    ),
    ("tracking", "t.json", b'[{"death": 1, "death": 2}]'),
    ("unheard_of", "u.csv", b"a,b\n1,2\n3\n"),
]


class _FeedGenerator:
    """Generates rows for each input table from a single seeded RNG."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.04 else default

    def counts(self, columns: Sequence[str]) -> dict:
        return {
            name: self.rarely(self.pick(0, 0, 1, 2, 7, 30), None, None, -5, 900)
            for name in columns
        }

    def days(self, n_days: int = N_DAYS) -> Iterator[datetime.date]:
        """Yield a date series that may start late, end early, and contain gaps and duplicates."""
        for offset in range(
            self.pick(0, 0, 0, 0, 3, n_days - 8, n_days - 7),
            n_days - self.pick(0, 0, 0, 2),
        ):
            yield from [day(offset)] * self.rarely(1, 0, 2, 3)

    def spell(self, date: datetime.date, *formats: str) -> str | None:
        text = self.pick(*formats).format(y=date.year, m=date.month, d=date.day)
        invalid_dates = (
            None,
            "",
            "pending",
            "2020-02-30",
            "13/45/2020",
            f"{text}x",
            f"\t{text}",
            "20-07-31",
        )
        return self.rarely(
            self.rarely(text, f" {text} ", f"{text}T00:00", f"{text} 12:00 AM"),
            *invalid_dates,
        )

    def county_cases(self) -> Iterator[dict]:
        for _, state, state_fips in STATES:
            for index, county in enumerate(
                ["Ash", "Elm", "ELM", "Oak", "New York City", "Unknown"]
            ):
                fips = (
                    f"{state_fips}{max(index, 1):03d}"
                    if state_fips and index < 4
                    else None
                )
                for date in self.days():
                    raw_fips = self.rarely(
                        fips, None, "n/a", "-1", "1003", f"{fips}.0", f" {fips}"
                    )
                    totals = {
                        name: self.rarely((date - day(0)).days, None, 0, 500)
                        for name in ("cases", "deaths")
                    }
                    yield {
                        "date": date,
                        "county": county,
                        "state": state,
                        "fips": raw_fips,
                        **totals,
                    }

    def state_cases(self) -> Iterator[dict]:
        for _, state, state_fips in [*STATES[1:], ("", "Only State", "09")]:
            for date in self.days(N_DAYS - 1):
                fips = self.rarely(state_fips, None, "1")
                yield {
                    "date": date,
                    "state": state,
                    "fips": fips,
                    **self.counts(["cases", "deaths"]),
                }

    def tracking(self) -> Iterator[dict]:
        for code, _, state_fips in STATES:
            for date in self.days():
                date_int = self.rarely(
                    int(f"{date:%Y%m%d}"), 20200230, 2020731, -2020731, 0, 202007310
                )
                yield {
                    "date": date_int,
                    "state": code,
                    "fips": self.rarely(state_fips, None, "02"),
                } | self.counts(TRACKING_MEASURES)
        yield {"date": 20201301, "state": "NEVER"}
        yield {"date": 20200731, "state": "MN", "total_test_results_increase": 99999}
        yield {"date": 20200812, "state": "NC"}

    def mobility(self) -> Iterator[dict]:
        for _, state, state_fips in STATES:
            for date in self.days():
                yield {
                    "country_region_code": self.rarely("US", None, "NA"),
                    "country_region": self.rarely(
                        "United States", "united states", "Elsewhere"
                    ),
                    "sub_region_1": self.rarely(state, None, f"{state} ", "ZZ"),
                    "sub_region_2": self.rarely("Ash County", None, ""),
                    "census_fips_code": self.rarely(
                        f"{state_fips}001", None, f"{state_fips}001.0"
                    ),
                    "date": date,
                } | self.counts(
                    [
                        "retail_change",
                        "transit_change",
                        "workplaces_change",
                        "residential_change",
                    ]
                )

    def lab_tests(self) -> Iterator[dict]:
        for code, _, _ in STATES[1:]:
            for outcome in ("Positive", "Negative", "Inconclusive"):
                for date in self.days(N_DAYS - 4):
                    yield {
                        "state": code,
                        "overall_outcome": self.rarely(outcome, None, "positive"),
                        "date": self.spell(
                            date, "{y}/{m:02}/{d:02}", "{m}-{d}-{y}", "{y}{m:02}{d:02}"
                        ),
                    } | self.counts(["new_results_reported", "total_results_reported"])

    def case_death(self) -> Iterator[dict]:
        for code, _, _ in STATES:
            for date in self.days():
                counts = self.counts(
                    ["tot_cases", "tot_death", "new_case", "new_death"]
                )
                yield {
                    "state": code,
                    "submission_date": self.spell(
                        date, "{m:02}/{d:02}/{y}", "{m}.{d}.{y}"
                    ),
                    **counts,
                }
        yield from [{"state": "MN", "submission_date": "12/31/2020", "new_case": 1}] * 6

    def hospital_history(self) -> Iterator[dict]:
        for code, _, _ in STATES[:-1]:
            for date in self.days(N_DAYS - 10):
                counts = self.counts([BEDS, *ADMISSIONS, ICU_PATIENTS])
                yield {
                    "state": code,
                    "date": self.spell(date, "{y}-{m:02}-{d:02}", "{y}.{m}.{d}"),
                    **counts,
                }

    def hospital_daily(self) -> Iterator[dict]:
        for hour, day_offset in enumerate(
            [54, 55, 56, 57, 57, 60, 59, 62, 63, 63, 64, 66, 67, 68, 70, 72]
        ):
            downloaded_at = datetime.datetime(2020, 10, 1, hour)
            for code, _, _ in self.random.choices(STATES, k=10):
                cutoff = self.spell(
                    day(day_offset - self.pick(0, 0, 1, 3)), "{y}/{m:02}/{d:02}"
                )
                counts = self.counts([BEDS, *ADMISSIONS, ICU_PATIENTS])
                yield {
                    "downloaded_at": downloaded_at,
                    "state": code,
                    "reporting_cutoff_start": cutoff,
                    **counts,
                }
        yield {
            "downloaded_at": datetime.datetime(2020, 10, 1, 0),
            "state": "MN",
            "reporting_cutoff_start": 'a,"\nb',
        }
        yield {
            "downloaded_at": datetime.datetime(2020, 10, 2),
            "state": "MN",
            "reporting_cutoff_start": "no date",
        }

    def county_lookups(self) -> Iterator[dict]:
        for _, state, state_fips in STATES:
            for county in ("000", "000", "001", "002", "002", self.pick("003", None)):
                fips = self.pick(
                    f"{state_fips}{county}", f"{state_fips}{county}.0".lstrip("0")
                )
                population = self.pick(
                    "1000", "1000", "2000", " 70", "3e3", "0", "-5", "12.5", "(X)", None
                )
                names = {
                    "stname": self.rarely(state, None),
                    "ctyname": state if county == "000" else f"Shire {county}",
                }
                area = {
                    "population": population,
                    "area_in_square_miles_total_area": self.pick(
                        "12.5", "4", "0.0", ""
                    ),
                }
                votes = {
                    name: self.pick(10.0, 10.0, 20.0, None)
                    for name in ("votes_dem", "votes_gop")
                }
                yield {
                    "source": "population",
                    "state": state_fips,
                    "county": county,
                    "popestimate2019": population,
                    **names,
                }
                yield {
                    "source": "metro",
                    "fipscounty": fips,
                    "msaname": self.pick("EAST", "WEST", "", None),
                }
                yield {
                    "source": "density",
                    "target_geo_id2": fips,
                    "geographic_area_2": county,
                    **area,
                }
                yield {
                    "source": self.rarely("election", "rumour"),
                    "combined_fips": fips,
                    **votes,
                }

    def state_lookups(self) -> Iterator[dict]:
        for code, state, _ in [*STATES[:-1], *STATES[:3]]:
            yield {
                "state_code": code,
                "state_name": state,
                "region": self.pick("North", "South", None, "All"),
                "division": self.pick("Coast", "Hills", None),
                "party": self.pick("republican", None),
                "tile_row": self.pick(1, None),
                "hex_x": self.pick(0.5, None),
            } | self.counts(["population", "votes_dem", "votes_gop", "votes_total"])

    def map_sheets(self) -> Iterator[dict]:
        text_columns = [
            "name",
            "description",
            "plot",
            "ab",
            "status",
            "zone",
            "road",
            "image",
            "color",
        ]
        for layer in ("plots", "shapes", "points"):
            for geometry in GEOMETRY_CELLS:
                row = {
                    "map_id": self.pick(1, 1, 2, -3),
                    "layer": layer,
                    "geometry": geometry,
                }
                row |= {name: self.pick(*FREE_TEXTS) for name in text_columns}
                row |= {
                    name: self.pick(*NUMBER_TEXTS)
                    for name in ("katha", "statuscode", "price", "lat", "lon")
                }
                yield row | {"include": "y"}
                yield row | {"include": self.pick("y", "Y", "y ", "n", "", None)}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables, each with its rows in random order."""
    feeds = _FeedGenerator(seed)
    generators = [
        feeds.county_cases,
        feeds.state_cases,
        feeds.tracking,
        feeds.mobility,
        feeds.lab_tests,
        feeds.case_death,
        feeds.hospital_history,
        feeds.hospital_daily,
        feeds.county_lookups,
        feeds.state_lookups,
        feeds.map_sheets,
    ]
    tables = {}
    for generate in generators:
        rows = list(generate())
        # Use non-contiguous IDs unrelated to row order, so that no code can rely on the ID sequence or row order.
        ids = feeds.random.sample(range(-500, 20 * len(rows)), len(rows))
        feeds.random.shuffle(rows)
        tables[generate.__name__] = [
            row | {"line_no": n, "row_id": n} for row, n in zip(rows, ids, strict=True)
        ]
    files = [
        {"feed": feed, "file_name": name, "content": content}
        for feed, name, content in LANDED_FILES
    ]
    return write_tables(folder, landed_files=files, **tables)
