from rooftree.plans.warehouse.ledger import TableStats, compute_draft_stats
from tests.builders import at, table


def test_draft_stats_count_distinct_keys_exactly_across_bigint_range(spark, store):
    keys = [
        0,
        1,
        1,
        63,
        64,
        65,
        -1,
        -64,
        -65,
        -65,
        2**32 + 1,
        2**63 - 1,
        -(2**63),
        None,
    ]
    rows = [
        {"id_agency": key, "id_agency_tm": 1, "row_insert_date": at(0)} for key in keys
    ]
    draft = store.draft()
    draft.replace("agency", table(spark, "agency", rows))
    expected = TableStats(rows=14, last_key=2**63 - 1, distinct_keys=11, incomplete=1)
    assert compute_draft_stats(draft, {"agency": store.current()}) == {
        "agency": expected
    }
