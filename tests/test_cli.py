"""The command line over a hand-made raw zone. Every record is made up for the test."""

from __future__ import annotations

import json
import os

from snapclean.__main__ import main


def write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def person(name, mass):
    return {"name": name, "height": "170", "mass": mass, "hair_color": "brown", "skin_color": "fair",
            "eye_color": "blue", "birth_year": "20BBY", "gender": "male", "url": f"http://api/{name}/"}


def test_a_zone_without_records_is_reported(spark, tmp_path):
    zone, report = str(tmp_path / "zone"), str(tmp_path / "report")
    write(f"{zone}/raw/s/people_20260101_020000.json", "", 1_000)
    assert main(["clean-latest", "--zone", zone, "--out", str(tmp_path / "out"), "--report", report]) == 0
    assert [r.status for r in spark.read.parquet(report).collect()] == ["unreadable"]
