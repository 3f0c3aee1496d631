"""Year-over-year score trend against a brute-force computation on small rows."""

from __future__ import annotations

from procurelake.operators.scoring import score_trend

# Made-up supplier-year scores: a gap year, a NULL score, a single-year
# supplier, tied scores and rows given out of year order.
ROWS = [
    (1, 2023, 80.0, 1),
    (1, 2025, 70.0, 3),
    (1, 2024, 90.0, 1),
    (2, 2024, None, 4),
    (2, 2023, 60.0, 2),
    (2, 2025, 65.0, 2),
    (3, 2025, 70.0, 3),
    (4, 2024, 90.0, 1),
]


def _brute_force():
    out = set()
    by_supplier = {}
    for row in ROWS:
        by_supplier.setdefault(row[0], []).append(row)
    for rows in by_supplier.values():
        rows.sort(key=lambda r: r[1])
        prev = None
        for sid, year, score, rank in rows:
            p_year, p_score, p_rank = (prev[1], prev[2], prev[3]) if prev else (None, None, None)
            change = score - p_score if score is not None and p_score is not None else None
            rank_change = rank - p_rank if p_rank is not None else None
            falling = score < p_score if score is not None and p_score is not None else None
            out.add((sid, year, score, rank, p_year, p_score, p_rank, change, rank_change, falling))
            prev = (sid, year, score, rank)
    return out


def test_score_trend_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "supplier_id long, year int, supplier_score double, rank_in_year int")
    got = {tuple(r) for r in score_trend(df).collect()}
    assert got == _brute_force()
