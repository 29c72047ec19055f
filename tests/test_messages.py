"""Message-log parsing splits the deduplicated lines into parsed messages and rejects."""

import pytest

from compare import data_dir
from tidemark.plans.messages import (blocks_of, costs, dedup_shipments, message_rejects, messages_parse, parse_lines,
                                     session_summary, tool_outcomes)
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rejects_and_messages_partition_the_lines(spark, sf):
    base = data_dir(sf)
    ok = [r["line_id"] for r in messages_parse(spark, base).select("line_id").collect()]
    rej = message_rejects(spark, base).collect()
    lines = [r["line_id"] for r in dedup_shipments(read_table(spark, base, "agent_messages")).select("line_id").collect()]
    assert all(r["error"] for r in rej)
    assert not set(ok) & {r["line_id"] for r in rej}
    assert sorted(ok + [r["line_id"] for r in rej]) == sorted(lines)


# A made-up agent session, made up for this test: one call answered, one not.
SESSION = [
    '{"type": "system", "subtype": "init"}',
    '{"type": "user", "message": {"content": "count the rows"}}',
    '{"type": "assistant", "message": {"model": "m1", "content": [{"type": "text", "text": "Sure"}, '
    '{"type": "tool_use", "id": "c1", "name": "run"}, {"type": "tool_use", "id": "c2", "name": "read"}]}}',
    '{"type": "user", "message": {"content": [{"type": "tool_result", "tool_use_id": "c1", "content": "7", "is_error": false}]}}',
    '{"type": "result", "subtype": "ok", "duration_ms": 5, "duration_api_ms": 4, "is_error": false, "num_turns": 2, '
    '"session_id": "s", "total_cost_usd": 0.25}',
    '{"type": "system", "subtype": "init"} trailing',
    '{"type": "system", "subtype": "init"}, {"type": "system"}',
    '{"type": "system", "subtype": NaN}',
    '[1]', 'null', '', None,
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "s", i, raw) for i, raw in enumerate(SESSION)]
    lines = spark.createDataFrame(rows, "line_id long, session_id string, at long, raw string")
    return parse_lines(lines.selectExpr("line_id", "session_id", "timestamp_seconds(at) as received_at", "raw"))


def test_only_a_single_object_is_a_message(parsed):
    errors = {r.line_id: r.error for r in parsed.select("line_id", "error").collect()}
    assert errors == {i: None if i < 5 else "not_json" for i in range(len(SESSION))}


def test_blocks_costs_and_tool_calls_of_a_session(parsed):
    blocks = blocks_of(parsed)
    found = blocks.orderBy("line_id", "position").select("line_id", "position", "block_type", "text", "tool_id").collect()
    assert [tuple(r) for r in found] == [
        (2, 0, "text", "Sure", None), (2, 1, "tool_use", None, "c1"), (2, 2, "tool_use", None, "c2"), (3, 0, "tool_result", "7", "c1")]
    assert [tuple(r) for r in costs(parsed).collect()] == [("s", 1, 0.25)]
    calls = tool_outcomes(blocks).orderBy("tool_id").select("tool_name", "answered", "is_error").collect()
    assert [tuple(r) for r in calls] == [("run", True, False), ("read", False, None)]
    s = session_summary(parsed, blocks).first()
    assert (s.lines, s.rejects, s.user_messages, s.assistant_messages, s.result_messages, s.tool_calls) == (12, 7, 2, 1, 1, 2)
