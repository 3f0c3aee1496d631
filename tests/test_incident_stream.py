"""Incident reports that arrive in batches: withdrawals, repeated batches, empty batches."""

from __future__ import annotations

from collections import Counter

import pytest

from procurelake.plans import cleaning
from procurelake.session import run_folder
from procurelake.sources.raw import INCIDENT_SCHEMA
from procurelake.streaming import incidents as stream

# Reports invented for the test: id, type, severity, date, order, description.
REPORTS = [
    [
        (1, "late delivery", "HIGH", "2025-03-05", "10", " box torn "),
        (2, "damage", "low", "2025-3-6", "10", None),
        (3, "damage", "low", "2025-03-07", "99", "unknown order"),
        (None, "damage", "low", "2025-03-07", "10", "no id"),
    ],
    [
        (2, "damage", "low", "2025-3-6", "10", None),
        (3, "damage", "low", "2025-03-07", "10", "now a known order"),
        (4, "damage", "medium", "2025-04-01", "11", "twice at once"),
        (4, "damage", "medium", "2025-04-01", "11", "twice at once"),
        (5, "shortage", "critical", "n/a", "11", "no date"),
    ],
    [],
    [
        (2, "damage", "low", "2025-03-06", "11", "third time"),
        (4, "damage", "medium", "2025-04-01", "11", "again"),
        (6, "shortage", "low", "2025-03-31", "x", "no number"),
        (7, "shortage", "low", "2025-03-31", "11", "late row of an old month"),
    ],
]


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("together", [False, True])
def test_batches_end_like_one_run_over_all_reports(spark, together):
    headers = spark.createDataFrame([(10, 1), (11, 2)], "order_id long, supplier_id long")
    folder = run_folder(spark, "incident_stream_test")
    refresh = stream.IncidentRefresh(spark, folder, headers)
    everything = [r for batch in REPORTS for r in batch]
    for i, batch in enumerate([everything] if together else REPORTS):
        reports = spark.createDataFrame(batch, INCIDENT_SCHEMA)
        refresh.write_batch(reports, i)
        if i == 1:  # a batch that stopped late is repeated by a new process
            refresh = stream.IncidentRefresh(spark, folder, headers)
            refresh.write_batch(reports, i)

    checked = cleaning.check_incidents(spark.createDataFrame(everything, INCIDENT_SCHEMA), headers)
    clean = rows(stream.current_clean_incidents(spark, folder))
    assert clean == rows(cleaning.clean_incident_rows(checked))
    assert {r[0] for r in clean} == {1, 5, 7}
    quarantine = rows(stream.current_quarantine(spark, folder).select("incident_id", "description", "quarantine_reason"))
    assert quarantine == Counter(
        {
            ("2", None, "duplicate_incident_id"): 2,
            ("2", "third time", "duplicate_incident_id"): 1,
            ("3", "unknown order", "duplicate_incident_id"): 1,
            ("3", "now a known order", "duplicate_incident_id"): 1,
            ("4", "twice at once", "duplicate_incident_id"): 2,
            ("4", "again", "duplicate_incident_id"): 1,
            ("6", "no number", "invalid_order_id"): 1,
            (None, "no id", "missing_incident_id"): 1,
        }
    )
    months = rows(stream.current_monthly_counts(spark, folder))
    assert months == Counter({(1, 2025, 3, 1): 1, (2, None, None, 1): 1, (2, 2025, 3, 1): 1})
