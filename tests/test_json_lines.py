import json

from orderlake.sources.json_lines import QUARANTINE, ingest
from orderlake.sources.tables import ORDER_RESPONSES
from tests.comparison import rows_of


def test_ingest_preserves_bodies_and_quarantines_invalid_lines(spark, tmp_path):
    bodies = ["", "<html>", '{\n "d": {"name": "Zoë   🙂\\n"}\r\n}']
    valid_lines = [
        json.dumps(
            {
                "response_id": n,
                "parent_key": "1|null",
                "fetched_at": "2024-03-10T02:30:00.5",
                "body": body,
            }
        )
        for n, body in enumerate(bodies)
    ]
    # These lines are intentionally malformed.
    malformed_lines = [
        "<lost>",
        "<lost>",
        "",
        "null",
        f"[{valid_lines[0]}]",
        valid_lines[0][:-5],
        valid_lines[0] + valid_lines[1],
    ]
    incomplete_line = '{"response_id": "seven", "body": "text"}'
    partition_dir = tmp_path / "files/entity=status/fetch_date=2024-03-09"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.jsonl").write_text(
        "\n".join([*valid_lines, *malformed_lines, incomplete_line, valid_lines[2]])
    )

    counts_df = ingest(spark, str(tmp_path / "files"), ORDER_RESPONSES, str(tmp_path))

    assert rows_of(counts_df.drop("fetch_date")) == [
        ("status", 12, 7, 3, sum(map(len, bodies)))
    ]
    assert rows_of(
        ORDER_RESPONSES.read(spark, tmp_path),
        "response_id",
        "entity",
        "string(fetched_at)",
        "body",
    ) == [(n, "status", "2024-03-10 02:30:00.5", body) for n, body in enumerate(bodies)]
    assert set(
        rows_of(QUARANTINE.read(spark, tmp_path), "line", "problem", "copies")
    ) == {
        (incomplete_line, "incomplete", 1),
        *((line, "damaged", malformed_lines.count(line)) for line in malformed_lines),
    }
