"""The grid search records scores as it goes, resumes after a stop, and never scores a spec twice."""

from __future__ import annotations

import pytest

from ticklake.plans import forecasts

GRID = dict(p=(0, 1), d=(1,), q=(0,), max_order=1, intercept=False)


def test_stopped_search_goes_on_and_a_second_one_fits_nothing(spark, sf_small, tmp_path, monkeypatch):
    score, asked, stops = forecasts._walk_forward_scores, [], [False, True]

    def counted(spark, data_dir, pending):
        if stops and stops.pop(0):
            raise RuntimeError("stopped")
        asked.extend((r.series_id, r.spec_key) for r in pending.collect())
        return score(spark, data_dir, pending)

    monkeypatch.setattr(forecasts, "_walk_forward_scores", counted)
    search = lambda: forecasts.walk_forward_grid_search(spark, sf_small, root=str(tmp_path), grid=GRID, batches=3).collect()
    with pytest.raises(RuntimeError):
        search()
    begun = len(asked)
    assert begun > 0
    found = search()
    assert len(asked) > begun and len(set(asked)) == len(asked)
    again = search()
    assert len(set(asked)) == len(asked)
    drop = lambda rows: [(r.series_key, r["rank"], r.spec_key, r.rmse) for r in rows]
    assert sorted(drop(found)) == sorted(drop(again))
    assert not any(r.new for r in again)
