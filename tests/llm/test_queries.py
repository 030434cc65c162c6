"""Corpus jobs over the smallest tables: one row for each document, and agreement of counts with spans."""

from __future__ import annotations

import os

from loyalflow.llm import queries


def test_secret_counts_agree_with_spans(spark, data_dir):
    rows = queries.secret_spans(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len({r.doc_id for r in rows}) == len(rows) and any(r.n_hex for r in rows)
    for r in rows:
        assert [r.spans.count(f"{kind}:") for kind in ("assign", "access", "hex")] == [r.n_assign, r.n_access, r.n_hex]
