"""The history of declarations is the same however finely its landings are cut into spans."""

import pytest

from quayside.operators.latest import declaration_history
from quayside.sources.responses import read_declarations


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_spans_do_not_change_the_history(spark, request, folder):
    responses = spark.read.parquet(f"{request.getfixturevalue(folder)}/responses.parquet")
    declarations = read_declarations(responses)
    whole, cut = (sorted(map(repr, declaration_history(declarations, spans=n).collect())) for n in (1, 37))
    assert whole == cut and len(whole) > 50
    rows = declaration_history(declarations, responses).collect()
    numbers: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.imo, r.seq, r.pos)):
        numbers.setdefault(r.imo, []).append(r)
    for own in numbers.values():
        assert [r.nth for r in own] == list(range(1, len(own) + 1))
        kept = [r for r in own if r.stored]
        assert [r.agent_changed for r in kept] == [False, *(a.agent != b.agent for a, b in zip(kept, kept[1:]))][: len(kept)]
        assert [r.purpose_changed for r in kept] == [False, *(a.purpose_labels != b.purpose_labels for a, b in zip(kept, kept[1:]))][: len(kept)]
        assert all(r.agent_changed is None for r in own if not r.stored)
