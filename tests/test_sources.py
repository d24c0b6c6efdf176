"""Landing-file readers (strict JSON, declared CSV, JSON arrays, lineage) and raw line verdicts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from paddock.plans.bronze import read_landing
from paddock.plans.entities import CIRCUITS, CONSTRUCTORS, RESULTS, SPRINTS


def _landing(files: dict[str, str]) -> str:
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def test_json_lines_missing_and_unknown_fields(spark):
    root = _landing({"2025-01/constructors.json": '{"constructorId": "c1", "name": "A", "extra": 1}\n{"constructorId": "c2"}\n'})
    rows = read_landing(spark, CONSTRUCTORS, root, "2025-01").orderBy("constructorId").collect()
    assert [(r.constructorId, r.name, r.nationality) for r in rows] == [("c1", "A", None), ("c2", None, None)]
    assert rows[0].source_file == "landing/2025-01/constructors.json"


@pytest.mark.parametrize("bad", ['{"season": 2020, "raceName":', '{"season": 2020, "round": "abc"}'])
def test_json_lines_strict_read_fails(spark, bad):
    root = _landing({"2025-01/results/a.json": '{"season": 2020, "round": 1}\n' + bad + "\n"})
    with pytest.raises(Exception):
        read_landing(spark, RESULTS, root, "2025-01").write.format("noop").mode("overwrite").save()


def test_csv_with_declared_schema_keeps_text_ids(spark):
    # made-up circuit rows for the test
    text = "circuitId,url,circuitName,lat,long,locality,country\n007,u/007,old ring,1.5,2.5,north,Kel\n"
    root = _landing({"2025-02/circuits.csv": text})
    row = read_landing(spark, CIRCUITS, root, "2025-02").first()
    assert (row.circuitId, row.lat, row.source_file) == ("007", 1.5, "landing/2025-02/circuits.csv")


def test_sprint_files_hold_json_arrays(spark):
    records = [{"season": 2020, "round": 1, "constructorId": "c", "driverId": "d", "date": "01/02/2020", "points": 3}]
    root = _landing({"2025-01/sprints/a.json": json.dumps(records, indent=2), "2025-01/sprints/b.json": json.dumps(records * 2)})
    df = read_landing(spark, SPRINTS, root, "2025-01")
    assert df.count() == 3
    assert df.select("date").first()[0] == "01/02/2020"


# Raw lines below are made up for the test; each exercises one rule of the line check.
LINES = [
    ('{"round": 1, "season": 2020, "points": 2.5, "date": "2020-05-01", "status": "Finished"}', True),
    ('{"round": 1, "points": 2, "fastestLapTime": "1:31"}', True),
    ('{"round": null, "status": null}', True),
    ('{"raceName": "S\\u00e3o Paulo GP"}', True),
    ('{"raceName": "São Paulo GP"}', True),
    ('{"round": "abc"}', False),
    ('{"points": "2.5"}', False),
    ('{"round": "1"}', False),
    ('{"round": 1.5}', False),
    ('{"round": 3000000000}', False),
    ('{"status": 12}', False),
    ('{"date": "2020-5-1"}', False),
    ('{"round": 1, "season":', False),
    ("", False),
    ("[1, 2]", False),
    ('{} junk', False),
    ('{}{}', False),
    ('{}, {}', False),
    ('{}]', False),
    ('{}  ', True),
]


def is_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False
