"""Reading landed response files. Responses are made up."""

import datetime

from riskfeeds.sources import landing


def test_many_small_files_are_shared_out_in_few_tasks(spark, tmp_path):
    expected = set()
    for k in range(640):
        leaf = tmp_path / f"feed=f{k % 2}" / f"pipeline_date=2024-01-0{k % 3 + 1}" / "status=200"
        leaf.mkdir(parents=True, exist_ok=True)
        name, body = f"key {k}.gz", "" if k % 50 == 0 else f" é\r\n{k}\n"
        (leaf / name).write_bytes(body.encode())
        (leaf / f".{name}.crc").write_bytes(b"x")
        expected.add((f"f{k % 2}", name, datetime.date(2024, 1, k % 3 + 1), 200, body))
    got = landing.read_response_files(spark, str(tmp_path))
    assert got.rdd.getNumPartitions() <= 8
    rows = [tuple(row) for row in got.collect()]
    assert len(rows) == 640 and set(rows) == expected
