"""Helpers for building landing directories in tests."""

from __future__ import annotations

import itertools
import json
import os
from pathlib import Path

from panelspark.sources.tables import BEDS
from tests.support.tables import day

_MTIME_COUNTER = itertools.count(1_600_000_000)


def write_with_unique_mtime(path: Path, content: str | bytes) -> None:
    """Write a file with a unique, increasing modification time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (0, next(_MTIME_COUNTER)))


def stop(*_, **__) -> None:
    """Simulate an interrupted run when patched in for any pipeline step."""
    raise InterruptedError


def write_downloads(folder: Path, n_days: int) -> str:
    """Write synthetic downloads in the source formats: one county with 10 new cases a day, and a city with no FIPS code."""
    cumulative_cases = [(day(n), 10 * (n + 1)) for n in range(n_days)]
    tracking = [
        {
            "date": int(f"{date:%Y%m%d}"),
            "state": state,
            "fips": fips,
            "positiveIncrease": 10,
        }
        for date, _ in [*cumulative_cases, (day(n_days), 0)]
        for state, fips in (("ME", "23"), ("GU", "66"))
    ]
    files = {
        "county_cases.csv": "date,county,state,fips,cases,deaths\nsoon,Ash,Maine,23001,1,0\n"
        + "".join(
            f"{date},Ash,Maine,23001,{total},0\n" for date, total in cumulative_cases
        )
        + "".join(
            f"{date},New York City,New York,,{total},\n"
            for date, total in cumulative_cases
        ),
        "state_cases.csv": "date,state,fips,cases\n"
        + "".join(f"{date},Maine,23,{total}\n" for date, total in cumulative_cases),
        "tracking.json": json.dumps(tracking),
        "mobility.csv": "country_region,sub_region_1,sub_region_2,date,workplaces_percent_change_from_baseline\n"
        "United States,,,2020-07-20,-30\nUnited States,Maine,,2020-07-20,-20\nCanada,,,2020-07-20,-10\n",
        "population.csv": "STATE,COUNTY,STNAME,CTYNAME,POPESTIMATE2019\n"
        "23,000,Maine,Maine,5000\n23,001,Maine,Frêne County,2000\n",
        "metro.csv": "fipscounty,cbsaname,msaname\n23001,Coast,COAST\n23001,Coast,COAST\n",
        "density.csv": "a,b,c\nTarget Geo Id2,Population,Area in square miles - Total area\n23001,2000,80\n",
        "election.csv": ",votes_dem,votes_gop,combined_fips\n0,5.0,5.0,23001\n",
        "regions.csv": "State,State Code,Region,Division\nMaine,ME,Northeast,New England\n",
        "governors.csv": "state,party\nMaine,republican\n",
        "tiles.csv": "Row,Column,state\n0,11,Maine\n",
        "hospital_daily.csv": f"state,reporting_cutoff_start,{BEDS}\nME,2020/07/20,3\n",
        "plots/7.csv": 'include,geometry,Katha\ny,"[1,\n2]",NA\n',
    }
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="latin-1")
    return str(folder)
